import math
import random
import re
from collections import Counter, defaultdict

import pytest

from counterfoil.llm.mixing import (
    mix_documents,
    named_weights,
    plan_mix,
    cyclic_weights,
)
from counterfoil.llm.queries import source_mix
from counterfoil.session import configured
from counterfoil.storage.scratch import materialize
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support.spark import to_multiset, records

WEIGHTS_1_2_3 = cyclic_weights([1, 2, 3])


def compute_redistributed_targets(sizes):
    weights = {
        name: i % 3 + 1
        for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            w for name, w in weights.items() if name not in capped
        )
        newly_capped = {
            name: 3 * size
            for name, size in sizes.items()
            if name not in capped and scale * weights[name] > 3 * size
        }
        if not newly_capped:
            return {name: scale * weight for name, weight in weights.items()} | capped
        capped |= newly_capped


def assert_valid_mix_plan(plan, rows):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, *_, source in rows:
        sizes[source] += len(split_words(text))
    for row in plan:
        by_source[row.source].append(row)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in rows
    )
    for source, target in compute_redistributed_targets(sizes).items():
        rate = target / (sizes[source] or 1)
        for row in by_source[source]:
            assert row.source_size == sizes[source] and row.target == pytest.approx(
                target
            )
            assert (
                math.floor(rate) <= row.copies <= min(math.ceil(rate), 3)
                and row.taken == row.copies * row.size
            )
        assert abs(sum(row.taken for row in by_source[source]) - target) <= max(
            row.size for row in by_source[source]
        )


def make_skewed_rows():
    rng = random.Random(0)
    counts = {
        "hot": 900,
        "Zed": 3,
        "a": 40,
        "é": 25,
        "～": 130,
        "😀": 60,
        "": 90,
        None: 70,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(rng.choice([10, 10, 30, 90]), doc_id), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (5000, " ", "en", "wordless"), *make_edge_case_rows(3_000)]


def test_skewed_capped_and_edge_case_sources_meet_targets_regardless_of_partitioning(
    spark,
):
    docs = documents(spark, make_skewed_rows())
    plan = plan_mix(docs, WEIGHTS_1_2_3)
    assert_valid_mix_plan(records(plan), make_skewed_rows())
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(plan))
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert to_multiset(plan_mix(docs.repartition(5), WEIGHTS_1_2_3)) == to_multiset(
            plan
        )
    assert to_multiset(plan_mix(docs, WEIGHTS_1_2_3, seed=1)) != to_multiset(plan)


def test_mix_preserves_columns_and_emits_planned_copy_counts(spark, any_limits):
    docs = documents(spark, make_skewed_rows())
    weights = named_weights({"hot": 1, "odd": 5, None: 1, "a": -1})
    planned_copies = Counter()
    for row in records(plan_mix(docs, weights)):
        planned_copies[row.doc_id, row.source] += row.copies
    mixed = mix_documents(docs, weights)
    assert (
        mixed.columns == docs.columns
        and to_multiset(mixed.select("doc_id", "source")) == +planned_copies
    )
    assert {source for _, source in +planned_copies} == {
        "hot",
        "odd",
        None,
    } and planned_copies[9100, "odd"] == 6


@pytest.mark.parametrize(("repeats", "shuffles"), [(1, 1), (40, 2)])
def test_texts_are_shuffled_once_unless_row_key_is_skewed(
    spark, tiny_limits, repeats, shuffles
):
    rows = [(doc_id, generate_text(10, doc_id)) for doc_id in range(5)] + [
        (5, generate_text(10, "hot"))
    ] * repeats
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        mixed = mix_documents(
            materialize(documents(spark, rows)), named_weights({"web": 1})
        )
        assert (
            len(
                re.findall(
                    "Exchange hashpartitioning.*row_key", get_physical_plan(mixed)
                )
            )
            == 1 + shuffles
        )
        assert to_multiset(mixed.select("doc_id", "text")) == Counter(rows)


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), WEIGHTS_1_2_3).isEmpty()


def test_job_meets_source_targets(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_valid_mix_plan(records(source_mix(spark, sample_dir)), rows)
