"""Small test corpora. All texts are synthetic."""

import random
import re
import uuid

import pyarrow.parquet as pq
from pyspark.sql.functions import expr, lit

from counterfoil.operators.frames import create_local_df
from counterfoil.storage.scratch import new_folder

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "row_key",
        "_hash",
        "count",
        "size",
        "score",
        "label",
        "kept",
        "node",
        "copies",
        "target",
        "words",
    ),
    *(
        "serial",
        "offset",
        "version",
        "spans",
        "ids",
        "new",
        "shard",
        "payload",
        "content",
        "n_tokens",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\n\x0b\x0c\r",
        "one",
        "Two  words",
        " edge ",
        "a\x00b",
        "no\u00a0break\u2003here",
        "▁ ▁x▁",
    ),
    *(
        "<s> </s> <unk> <0x41> <|endoftext|>",
        "ﬁ ½ ｶﾞ e\u0301 ẞ İ ¨",
        "漢字かな 😀🧑\u200d🚀 \U0010ffff \ufffd",
        "\n\nx\n\nx\r\n",
    ),
]


def generate_text(num_words: int, seed: object) -> str:
    """Generate a text of random pseudo-words in which word trigrams rarely repeat."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeioué"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Build rows with nulls in every column, empty texts, a very long text, a duplicate row and an id with two texts."""
    rows = [
        (9000 + i, text, "en", "odd")
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_text(long_text_words, "long")]
        )
    ]
    rows += 2 * [(9100, generate_text(80, "twice"), "en", "odd")]
    rows += [(9101, generate_text(80, seed), "en", "odd") for seed in ("this", "that")]
    rows += [
        (None, generate_text(80, seed), "en", "odd")
        for seed in ("nameless", "anonymous")
    ]
    return [
        *rows,
        (9102, generate_text(80, "nowhere"), None, None),
        (None, None, None, None),
    ]


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES),
        expr("map('k', 1)").alias("tags"),
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame with extra columns from rows of id, text and optional language and source."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return with_conflicting_columns(
        create_local_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(3)
    )


def read_sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def isolate_session_folder(spark, folder):
    """Return a ``new_folder`` stub that redirects only this session. Concurrent jobs still use the default folder."""

    def new_folder_stub(session, purpose):
        return (
            f"file:{folder}/{uuid.uuid4().hex}"
            if session is spark
            else new_folder(session, purpose)
        )

    return new_folder_stub
