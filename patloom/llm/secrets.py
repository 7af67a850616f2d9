"""Secret scanning that links the parts of multipart credentials.

Strong patterns are specific enough to be reported on their own. Weak candidates, such as user names, endpoints and
random-looking strings, are reported only if an interval join finds a complementary part nearby in the same scope:
an identifier or endpoint requires a secret, and a secret requires an identifier or endpoint.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.llm.arrays import slices
from patloom.llm.documents import select_id_and_text
from patloom.llm.staging import stage
from patloom.llm.workers import prepare_workers

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


class Rule(NamedTuple):
    """A detection rule for one kind of credential part.

    Matches are leftmost and non-overlapping. The value is the last matched group, or the full match if there is none,
    and must pass the ``accepts`` predicate. The reported span covers the value, or with ``whole_match`` the full match
    including the key name. The pattern must be compatible with both RE2 and Python's ``re``.
    """

    kind: str
    role: str
    weak: bool
    pattern: str
    accepts: Callable[[str], bool] = bool
    whole_match: bool = False


def _has_mixed_case_and_digit(value: str) -> bool:
    return all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"([A-Za-z0-9+/_.=-]+)"
_SECRET_ASSIGNMENT = (
    rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}{_VALUE}"
)
_USER_ASSIGNMENT = (
    rf"(?i:user_?(?:name|id)?|login|client_?id){_ASSIGNMENT_OPERATOR}([\w.@+-]+)"
)
_URL_CREDENTIAL = r"[^\s:/@]{1,128}"

# Strong rules come first. Rule order breaks ties between parts with the same start offset.
RULES = (
    Rule(
        "assign",
        SECRET,
        False,
        _SECRET_ASSIGNMENT,
        lambda value: len(value) >= 6,
        whole_match=True,
    ),
    Rule("access", IDENTIFIER, False, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", SECRET, False, r"[0-9a-f]{24,}"),
    Rule(
        "password",
        SECRET,
        True,
        rf"{_SECRET_ASSIGNMENT}|(?i:pwd|\bpass|_pass){_ASSIGNMENT_OPERATOR}{_VALUE}|://{_URL_CREDENTIAL}:({_URL_CREDENTIAL})@",
    ),
    Rule("key", SECRET, True, r"[A-Za-z0-9+/]{32,}={0,2}", _has_mixed_case_and_digit),
    Rule(
        "user",
        IDENTIFIER,
        True,
        rf"{_USER_ASSIGNMENT}|://({_URL_CREDENTIAL}):{_URL_CREDENTIAL}@",
    ),
    Rule(
        "endpoint",
        ENDPOINT,
        True,
        r"://(?:[^\s/@]{1,257}@)?([\w-]+(?:\.[\w-]+)*(?::[0-9]+)?)",
    ),
    Rule(
        "endpoint",
        ENDPOINT,
        True,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}([\w-]+(?:\.[\w-]+)+(?::[0-9]+)?)",
    ),
)

_SCOPE_BREAK = re.compile(r"\n[ \t\r]*\n")
_SLICE_BYTES = 4 << 20

_PART_FIELDS = {
    "start": pa.int64(),
    "rule": pa.int32(),
    "end": pa.int64(),
    "scope": pa.int64(),
}
_PART_FIELDS |= {"kind": pa.string(), "role": pa.string(), "weak": pa.bool_()}
_CANDIDATES_SCHEMA = (
    "doc_id long, "
    "parts array<struct<start: long, rule: int, end: long, scope: long, kind: string, role: string, weak: boolean>>"
)


def _match_rules(text: str, rules: list[tuple[int, Rule]]) -> Iterator[tuple]:
    """Yield the candidate parts in a text, skipping weak matches whose value span an earlier rule already matched."""
    scope_breaks = [match.end() for match in _SCOPE_BREAK.finditer(text)]
    seen_spans = set()
    for rule_index, rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            value_group = match.lastindex or 0
            if rule.accepts(match[value_group]) and not (
                rule.weak and match.span(value_group) in seen_spans
            ):
                seen_spans.add(match.span(value_group))
                start, end = match.span(0 if rule.whole_match else value_group)
                yield start, rule_index, end, bisect_right(
                    scope_breaks, start
                ), rule.kind, rule.role, rule.weak


def _find_candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            # Prefilter with RE2, which runs in linear time, and extract spans only for the rules that match.
            texts, rules_by_row = batch["text"], defaultdict(list)
            for rule_index, rule in enumerate(rules):
                for row in np.flatnonzero(
                    pc.match_substring_regex(texts, rule.pattern)
                ):
                    rules_by_row[row].append((rule_index, rule))
            matches = {
                row: list(_match_rules(texts[row].as_py(), row_rules))
                for row, row_rules in rules_by_row.items()
            }
            parts = pa.array(
                [matches.get(row, []) for row in range(len(texts))],
                pa.list_(pa.struct(_PART_FIELDS)),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "parts": parts})

    return select_id_and_text(docs).mapInArrow(scan_batches, _CANDIDATES_SCHEMA)


def _find_linked_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Return the weak ``row, part`` pairs that have a complementary part within ``reach`` on either side.

    Both sides are binned by ``reach`` code points. This turns the interval join into an equi-join with few rows per
    join key, regardless of how many parts a document has.
    """

    def assign_bins(
        df: DataFrame, is_secret_expr: str, *offset_exprs: str
    ) -> DataFrame:
        bins = F.explode(
            F.array_distinct(
                F.array(*(F.floor(F.expr(expr) / reach) for expr in offset_exprs))
            )
        )
        return df.select(
            "row",
            "part.scope",
            F.expr(is_secret_expr).alias("is_secret"),
            bins.alias("bin"),
            "part",
        )

    span_bounds = ["part.start", "part.end"]
    search_offsets = [f"part.start - {reach}", *span_bounds, f"part.end + {reach}"]
    weak_parts = assign_bins(
        parts.filter("part.weak"), f"part.role != '{SECRET}'", *search_offsets
    ).alias("own")
    all_parts = assign_bins(parts, f"part.role = '{SECRET}'", *span_bounds).alias(
        "other"
    )
    key_conditions = [
        F.col(f"own.{key}") == F.col(f"other.{key}")
        for key in ("row", "scope", "is_secret", "bin")
    ]
    gap = F.expr(
        "greatest(other.part.start - own.part.end, own.part.start - other.part.end)"
    )
    return weak_parts.join(
        all_parts, [*key_conditions, gap.between(0, reach)], "left_semi"
    )


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reach: int = 200
) -> DataFrame:
    """Scan the full text of each row for credentials.

    A scope is a sequence of consecutive non-blank lines. Two parts are linked if they share a scope, do not overlap,
    and are at most ``reach`` code points apart.

    Returns per row: ``doc_id`` and ``spans``, a list of ``kind, role, start, end, weak`` ordered by start and then by
    rule. Offsets are in code points and the end is exclusive. Secret values are not included. An empty or null
    text has no spans. Rows are scanned independently, even if their ids are null or duplicated.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    prepare_workers(docs.sparkSession)
    candidates = stage(
        _find_candidates(docs, rules).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "candidates",
    )
    linked = _find_linked_parts(
        candidates.select("row", F.explode("parts").alias("part")), reach
    )
    joined = candidates.join(
        linked.groupBy("row").agg(F.collect_set("part").alias("linked")), "row", "left"
    )
    findings = F.array_sort(
        F.concat(
            F.filter("parts", lambda part: ~part["weak"]),
            F.coalesce("linked", F.array()),
        )
    )
    fields = ("kind", "role", "start", "end", "weak")
    spans = F.transform(
        findings, lambda part: F.struct(*(part[name].alias(name) for name in fields))
    )
    return joined.select("doc_id", spans.alias("spans"))
