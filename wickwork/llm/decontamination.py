"""Find and remove benchmark passages in training text using only built-in Spark functions.

Hashes of the benchmark's word windows (n-grams) are broadcast and joined to every window of every document. Each
hash match is then verified against the actual words. Only matches and one row per document are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.documents import (
    ascii_lower,
    slices_between_spans,
    select_key_and_text,
    let,
    matches,
    merge_spans,
    evaluate_once,
    apply_text_edits,
    text_or_empty,
    join_findings,
)
from wickwork.llm.staging import stored
from wickwork.operators.joins import lookup_join

WINDOW_WORDS = 10

# ASCII letters and digits, plus all non-ASCII characters.
WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}0-9A-Z]+"


def _words() -> Column:
    return evaluate_once(matches(ascii_lower(text_or_empty()), WORD_PATTERN)).alias(
        "words"
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode ``words`` into windows of ``width`` words with ``start``, ``hash`` and ``phrase``; nulls if none fits."""
    last_start = F.size("words") - F.col("width")
    exploded = df.withColumn(
        "start",
        F.explode_outer(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
    )
    window = F.slice("words", F.col("start") + 1, F.col("width"))
    return exploded.withColumns(
        {"hash": F.xxhash64(window), "phrase": F.array_join(window, " ")}
    ).drop("words")


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct benchmark windows, each with a JSON list of the ids of the items containing it."""
    items = benchmark.select(F.col("item_id").cast("string"), _words()).filter(
        F.size("words") > 0
    )
    windows = _explode_windows(
        items.withColumn("width", F.least(F.size("words"), F.lit(window_words)))
    )
    item_ids_json = F.to_json(F.sort_array(F.collect_set("item_id")))
    return windows.groupBy("hash", "phrase", "width").agg(item_ids_json.alias("items"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report where windows of ``benchmark`` (``item_id``, ``text``) occur in each document.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Punctuation and
    ASCII case are ignored. The output columns are ``key``, ``doc_id``, ``n_words``, ``n_hit`` (number of matched
    words), ``spans`` (merged matches as zero-based word offsets) and ``item_ids`` (sorted as strings).

    Null and empty texts have no words and never match. If the benchmark is empty, all documents are clean.
    Duplicate documents and items count once. An item with a null id can match but is omitted from ``item_ids``.
    The benchmark's size is checked before broadcasting; if it is too large, a salted shuffle join is used instead.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    index = stored(_benchmark_windows(benchmark, window_words), "benchmark-windows")
    widths = sorted(
        row.width for row in index.select("width").distinct().collect()
    ) or [window_words]
    texts = (
        select_key_and_text(docs)
        .select("key", _words())
        .withColumn("n_words", F.size("words").cast("bigint"))
    )
    windows = _explode_windows(texts.withColumn("width", F.explode(F.lit(widths))))

    probed = lookup_join(
        windows, index.select("hash", F.lit(True).alias("suspect")), ["hash"], "left"
    )
    is_first_window = (F.col("width") == widths[0]) & (
        F.coalesce("start", F.lit(0)) == 0
    )
    candidates = probed.filter(F.isnotnull("suspect") | is_first_window)
    verified = lookup_join(
        candidates, index.select("phrase", "items"), ["phrase"], "left"
    )

    span = F.when(
        F.isnotnull("items"),
        F.struct("start", (F.col("start") + F.col("width")).alias("end")),
    )
    item_lists = F.transform(
        F.collect_set("items"), lambda items: F.from_json(items, "array<string>")
    )
    findings = verified.groupBy("key", "n_words").agg(
        merge_spans(F.collect_set(span)).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(item_lists))).alias("item_ids"),
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )
    return findings.select(
        "key", "key.doc_id", "n_words", n_hit.alias("n_hit"), "spans", "item_ids"
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    findings = find_contamination(docs, benchmark, window_words)
    return stored(
        findings.filter(F.size("spans") > 0).select("key", "spans"), "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows containing a benchmark window. Clean rows, including duplicates and null texts, are unchanged."""
    return join_findings(
        docs, _find_contaminated_spans(docs, benchmark, window_words), "left_anti"
    ).select("row.*")


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing punctuation. All rows are kept and clean rows are unchanged."""
    text = F.col("row.text")

    def rebuild_text(separators: Column) -> Column:
        tokens = F.transform(
            matches(text, WORD_PATTERN),
            lambda word, i: F.concat(word, F.get(separators, i + 1)),
        )
        return F.concat(
            separators[0], F.array_join(F.flatten(let(tokens, remove_spans)), "")
        )

    def remove_spans(tokens: Column) -> Column:
        return slices_between_spans(
            F.col("spans"),
            F.size(tokens),
            lambda start, size: F.slice(tokens, start, size),
        )

    joined = join_findings(
        docs, _find_contaminated_spans(docs, benchmark, window_words)
    )
    return apply_text_edits(
        joined, F.isnotnull("spans"), let(F.split(text, WORD_PATTERN), rebuild_text)
    )
