"""Find and redact credentials using only built-in Spark functions.

A credential consists of parts: an identifier, a secret and an endpoint. High-confidence parts are reported on
their own. Weak parts, such as a short password, a username or an address, are only candidates. An interval join
confirms a candidate when a complementary part is in the same scope: anywhere in the same section or config block,
or nearby in prose.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.llm.documents import (
    slices_between_spans,
    document_key,
    select_key_and_text,
    let,
    matches,
    merge_spans,
    apply_text_edits,
    join_findings,
)
from wickwork.llm.staging import stored

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_DISTANCE_CHARS = 200


class Rule(NamedTuple):
    """A detection rule for a credential part, captured by a regex ``group`` that must end the match.

    Parts with at least ``telling_chars`` characters are high-confidence. If shorter, or if it is unset, they are weak.
    """

    kind: str
    role: str | None
    pattern: str
    telling_chars: int | None = None
    group: int = 0
    weak_kind: str | None = None


ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
ACCOUNT_NAMES = "(?:user(?:_?name|_?id)?|login|account|client_?id)"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
BASE64 = "[A-Za-z0-9+/]"

# Findings with the same start offset are reported in this order.
RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        telling_chars=12,
        group=2,
        weak_kind="password",
    ),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", telling_chars=18),
    Rule("hex", SECRET, r"[0-9a-f]{16,}", telling_chars=16),
    Rule(
        "key",
        SECRET,
        rf"(?<!{BASE64})(?={BASE64}{{32}})(?=[A-Za-z+/]*+\d)(?=[a-z0-9+/]*+[A-Z]){BASE64}++=*",
    ),
    Rule(
        "account",
        IDENTIFIER,
        rf"(?i){ACCOUNT_NAMES}{ASSIGNMENT}([\w.@-]{{3,}})",
        group=1,
    ),
    Rule("userinfo", SECRET, r"//[^\s/:@]++:[^\s/@]++@"),
    Rule("url", ENDPOINT, r"""://[^\s"'<>]+"""),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){ASSIGNMENT}([\w.-]{{3,}}(?::\d+)?)",
        group=1,
    ),
    Rule(
        "address",
        ENDPOINT,
        rf"(?=\d)(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)(?::\d+)?",
    ),
)

# A blank line, a section header or a document separator ends a scope.
SCOPE_BREAK = Rule("break", None, r"\n(?=[\t\r\x20]*\n|\[[^\]\n]+\]\r?\n|---)")

# A block is a scope under a header or separator, or a run of settings including comments and continuation lines.
SECTION = rf"(?:\[[^\]\n]+\]\r?|---[^\n]*+)(?:(?!{SCOPE_BREAK.pattern})\n[^\n]*+)++"
SETTING_NAME = r"""[\t\x20{]*+(?:["']?[\w\p{L}.$/\[\]-]++["']?[\t\x20]*+){1,3}+"""
CONTINUATION = r"[\t\x20]++\S|[#;{}\]]|//|-\x20|\S++[\t\r\x20]*+(?![^\n])"
NEXT_SETTING = (
    rf"(?:(?!{SCOPE_BREAK.pattern})\n(?:{SETTING_NAME}[:=]|{CONTINUATION})[^\n]*+)"
)
# Colons also appear in prose, so a single line with a colon counts as a setting only if its name is quoted.
SETTINGS = rf"""{SETTING_NAME}(?:(?:=|(?<=["']):)[^\n]*+|:[^\n]*+{NEXT_SETTING}){NEXT_SETTING}*+"""
BLOCK = Rule("block", None, rf"(?md)^(?:{SECTION}|{SETTINGS})")


def _rule_matches(rule: Rule, rank: int) -> Column:
    """Return a rule's matches in ``text``, each with its part's ``size`` and its ``step`` from the last match's end."""
    text = F.col("text")

    def to_struct(match: Column, gap: Column, index: Column) -> Column:
        size = F.length(
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        is_high_confidence = (
            F.lit(False) if rule.telling_chars is None else size >= rule.telling_chars
        )
        return F.struct(
            F.lit(rank).alias("rank"),
            index.alias("serial"),
            F.when(is_high_confidence, rule.kind)
            .otherwise(rule.weak_kind or rule.kind)
            .alias("kind"),
            F.lit(rule.role).cast("string").alias("role"),
            is_high_confidence.alias("alone"),
            (F.length(gap) + F.length(match)).alias("step"),
            size.alias("size"),
            F.length(match).alias("match_size"),
        )

    def to_structs(hits: Column) -> Column:
        gaps_expr = F.when(F.size(hits) > 0, F.split(text, rule.pattern))
        return let(
            gaps_expr,
            lambda gaps: F.transform(
                hits, lambda match, i: to_struct(match, F.get(gaps, i), i)
            ),
        )

    return let(matches(text, rule.pattern), to_structs)


def _extract_parts(docs: DataFrame) -> DataFrame:
    """Extract every credential part with its ``start``, ``end`` and ``scope``.

    A part's ``extent`` is the span of its enclosing block, or its own span in prose. No text is shuffled, and
    windows are partitioned by document.
    """
    all_matches = F.concat(
        *[_rule_matches(rule, rank) for rank, rule in enumerate(RULES)]
    )
    layout = [_rule_matches(SCOPE_BREAK, -1), _rule_matches(BLOCK, -2)]
    with_layout = let(
        all_matches, lambda parts: F.when(F.size(parts) > 0, F.concat(parts, *layout))
    )
    parts = (
        select_key_and_text(docs)
        .select("key", F.inline(with_layout))
        .distinct()
        .repartition("key")
    )
    end = F.sum("step").over(Window.partitionBy("key", "rank").orderBy("serial"))
    with_offsets = parts.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("size")
    )
    running_window = Window.partitionBy("key").orderBy("start")
    span = F.struct("start", "end")
    scope = F.count_if(F.col("kind") == SCOPE_BREAK.kind).over(running_window)
    block = F.max(F.when(F.col("kind") == BLOCK.kind, span)).over(running_window)
    extent = F.when(F.col("end") <= block["end"], block).otherwise(span)
    df = with_offsets.withColumns(
        {
            "scope": scope,
            "extent": extent,
            "match_start": F.col("end") - F.col("match_size"),
        }
    )
    return df.filter(F.isnotnull("role")).drop("serial", "step", "size", "match_size")


def _confirm_weak_parts(parts: DataFrame, max_gap: int) -> DataFrame:
    """Return the weak parts within ``max_gap`` of a complementary part. Secrets pair with non-secrets and vice versa.

    Distance is measured between extents, using a range join binned into grid cells. Each cell holds few rows because
    a rule's matches do not overlap and parts in the same block are deduplicated to one row per side.
    """

    def to_bins(extents: DataFrame, margin: int) -> DataFrame:
        bounds = F.col("extent.start") - margin, F.col("extent.end") + margin
        bin_ids = F.sequence(*(F.floor(bound / (max_gap + 1)) for bound in bounds))
        return (
            extents.select(*join_keys).distinct().withColumn("cell", F.explode(bin_ids))
        )

    join_keys = ["key", "scope", "side", "extent"]
    is_secret = F.col("role") == SECRET
    weak_df = parts.filter(~F.col("alone")).withColumn("side", ~is_secret)
    left = to_bins(weak_df, max_gap).alias("weak")
    right = to_bins(parts.withColumn("side", is_secret), 0).alias("other")
    keys_match = [
        F.col(f"weak.{name}") == F.col(f"other.{name}")
        for name in ("key", "scope", "cell", "side")
    ]
    in_range = [
        F.col("other.extent.start") - F.col("weak.extent.end") <= max_gap,
        F.col("weak.extent.start") - F.col("other.extent.end") <= max_gap,
    ]
    return weak_df.join(
        left.join(right, keys_match + in_range, "left_semi"), join_keys, "left_semi"
    ).select(*parts.columns)


def _aggregate_findings(docs: DataFrame, max_gap: int) -> DataFrame:
    parts = stored(_extract_parts(docs), "credential-parts")
    confirmed = parts.filter("alone").unionByName(_confirm_weak_parts(parts, max_gap))
    finding = F.struct("start", "rank", "end", "kind", "role", "alone", "match_start")
    return confirmed.groupBy("key").agg(
        F.sort_array(F.collect_list(finding)).alias("findings")
    )


def find_credentials(docs: DataFrame, max_gap: int = MAX_DISTANCE_CHARS) -> DataFrame:
    """Return each document's ``doc_id`` and ``findings``, with findings ordered by start, then ``rank`` in ``RULES``.

    A finding has a ``kind``, a ``role``, zero-based ``start`` and ``end`` offsets in code points (end exclusive), and
    ``alone``, which is false if it needed confirmation by a complementary part within ``max_gap`` characters.
    A section or config block counts as a single location, regardless of its length.
    For an assignment, ``start`` is the offset of the value and ``match_start`` the offset of the name. Findings of
    different kinds may overlap. Null and empty texts have no findings, and duplicate rows are reported once.
    """
    joined = (
        docs.select(document_key())
        .distinct()
        .join(_aggregate_findings(docs, max_gap), "key", "left")
    )
    return joined.select(
        "key.doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def redact_credentials(
    docs: DataFrame, max_gap: int = MAX_DISTANCE_CHARS, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each merged span of findings with ``mask``. Duplicate rows are kept and clean rows are unchanged."""
    spans = _aggregate_findings(docs, max_gap).select(
        "key", merge_spans(F.col("findings")).alias("spans")
    )
    text = F.col("row.text")
    segments = slices_between_spans(F.col("spans"), F.length(text), text.substr)
    return apply_text_edits(
        join_findings(docs, stored(spans, "credentials")),
        F.isnotnull("spans"),
        F.array_join(segments, mask),
    )
