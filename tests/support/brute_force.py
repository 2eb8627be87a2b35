"""Brute-force reference implementations of the operators."""

import re
from functools import cache


def normalize_text(text):
    return "".join(
        character for character in text if character.isascii() and character.isalnum()
    ).upper()


def matches_pattern(text, pattern):
    @cache
    def matches_from(text_pos, pattern_pos):
        if pattern_pos == len(pattern):
            return text_pos == len(text)
        if pattern[pattern_pos] == "%":
            return any(
                matches_from(next_pos, pattern_pos + 1)
                for next_pos in range(text_pos, len(text) + 1)
            )
        if pattern[pattern_pos] == "\\":
            return text[text_pos : text_pos + 1] == pattern[
                pattern_pos + 1
            ] and matches_from(text_pos + 1, pattern_pos + 2)
        return (
            text_pos < len(text)
            and pattern[pattern_pos] in ("_", text[text_pos])
            and matches_from(text_pos + 1, pattern_pos + 1)
        )

    return matches_from(0, 0)


def get_matching_rules(left, right):
    digits = re.search("[0-9]+", right)
    left_segments, right_segments = (
        [segment.lstrip("0") for segment in number.split("/")]
        for number in (left, right)
    )
    rule_results = {
        "unpadded": left.lstrip("0") == right.lstrip("0"),
        "first_segment": left_segments[0] == right_segments[0],
        "last_segment": left_segments[-1] == right_segments[-1],
        "contains": matches_pattern(left, f"%{right}%"),
        "digit_prefix": digits and left.startswith(digits[0]),
    }
    return {rule for rule, matched in rule_results.items() if matched}


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def find_connected_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return set(map(frozenset, components))


def match_greedily(candidates):
    """Greedily match (rank, entry, line) candidates in sorted order, using each entry and line at most once."""
    matches, matched_nodes = set(), set()
    for rank, entry, line in sorted(candidates):
        if not matched_nodes & (endpoints := {("entry", entry), ("line", line)}):
            matches.add((rank, entry, line))
            matched_nodes |= endpoints
    return matches


def max_matching_size(candidates):
    """Return the size of a maximum bipartite matching over (entry, line) pairs."""
    lines_by_entry, entry_by_line = {}, {}
    for entry, line in candidates:
        lines_by_entry.setdefault(entry, []).append(line)

    def try_augment(entry, visited):
        for line in lines_by_entry[entry]:
            if line not in visited:
                visited.add(line)
                if line not in entry_by_line or try_augment(
                    entry_by_line[line], visited
                ):
                    entry_by_line[line] = entry
                    return True
        return False

    return sum(try_augment(entry, set()) for entry in lines_by_entry)


def area_under_roc(scores_and_labels):
    positives = [score for score, label in scores_and_labels if label is True]
    negatives = [score for score, label in scores_and_labels if label is False]
    u_statistic = sum(
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score in positives
        for neg_score in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
