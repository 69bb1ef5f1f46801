"""Resample a corpus to target token shares using only built-in Spark functions.

Token counts are aggregated into cells, one per combination of source, language and topic. Iterative proportional
fitting (raking) adjusts the cell weights until every margin meets its target shares, and each document is then
sampled at its cell's rate. Only cell totals are shuffled, so a dominant source does not cause skew.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.documents import (
    document_key,
    let,
    matches,
    evaluate_once,
    text_or_empty,
)
from wickwork.llm.staging import Staging, stored
from wickwork.operators.joins import lookup_join

TOKEN = r"\S+"
CONTENT_WORD_BYTES = 6
CELLS_PER_TASK = 500_000
DRAW_BITS = 53


@dataclass(frozen=True)
class Margin:
    """A stratification dimension: a document label and the target token share for each of its values.

    Explicit ``shares`` are normalized over the labels present, and unlisted labels get a share of zero. Otherwise,
    shares are proportional to token counts raised to ``exponent``: 1 keeps the distribution and 0 makes it uniform.
    Null is treated as a regular label. ``label`` is a document column or a function of the token array.
    """

    label: Column | Callable[[Column], Column]
    shares: Mapping[str | None, float] | None = None
    exponent: float = 0.5

    def demand(self, label: Column, token_count: Column) -> Column:
        """Return the label's unnormalized target weight."""
        if self.shares is None:
            return F.pow(token_count, self.exponent)
        share_cases = [
            F.when(label.eqNullSafe(name), float(share))
            for name, share in self.shares.items()
        ]
        return F.coalesce(*share_cases, F.lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates`` per cell. ``miss`` is the maximum relative error after ``sweeps`` iterations."""

    margins: Mapping[str, Margin]
    rates: DataFrame
    sweeps: int
    miss: float
    converged: bool


def vocabulary_topic(words: Column, topics: int = 8) -> Column:
    """Assign one of ``topics`` synthetic labels by the MinHash of a text's long words, for unlabelled corpora.

    Two texts share a label with probability at least the Jaccard similarity of their long words. Texts without
    long words get null.
    """
    hashes = F.transform(
        words,
        lambda word: F.when(
            F.octet_length(word) >= CONTENT_WORD_BYTES, F.xxhash64(word)
        ),
    )
    return F.concat(
        F.lit("topic"), F.pmod(F.array_min(hashes), F.lit(topics)).cast("string")
    )


def tempered_margins(exponent: float = 0.5) -> dict[str, Margin]:
    """Build temperature sampling margins that upweight small sources, languages and vocabulary topics."""
    labels = {
        "source": F.col("source"),
        "lang": F.col("lang"),
        "topic": vocabulary_topic,
    }
    return {name: Margin(label, exponent=exponent) for name, label in labels.items()}


def _document_profile(margins: Mapping[str, Margin]) -> Column:
    def build_profile(words: Column) -> Column:
        def get_label(margin: Margin) -> Column:
            return (
                margin.label
                if isinstance(margin.label, Column)
                else margin.label(words)
            ).cast("string")

        cell = F.struct(
            *[get_label(margin).alias(name) for name, margin in margins.items()]
        )
        return F.struct(
            cell.alias("cell"), F.size(words).cast("bigint").alias("tokens")
        )

    return evaluate_once(let(matches(text_or_empty(), TOKEN), build_profile)).alias(
        "profile"
    )


def _label(margin_name: str) -> Column:
    """Wrap a margin's label in a struct to make it a null-safe join key."""
    return F.struct(F.col("cell")[margin_name].alias("value"))


def _with_targets(
    cells: DataFrame, margins: Mapping[str, Margin], token_budget: float
) -> DataFrame:
    """Add ``target_{n}``, the total target token count for the cell's label in the n-th margin."""
    cells_with_targets = cells
    for index, (name, margin) in enumerate(margins.items()):
        totals = cells.groupBy(_label(name).alias("label")).agg(
            F.sum("tokens").alias("tokens")
        )
        weights = totals.select(
            "label",
            margin.demand(F.col("label.value"), F.col("tokens")).alias("demand"),
        )
        target = token_budget * F.col("demand") / weights.agg(F.sum("demand")).scalar()
        targets = weights.select("label", target.alias(f"target_{index}"))
        cells_with_targets = (
            cells_with_targets.withColumn("label", _label(name))
            .join(targets, "label")
            .drop("label")
        )
    return cells_with_targets


def _rescale_rates(cells: DataFrame, margins: Mapping[str, Margin]) -> DataFrame:
    """Rescale the rates to meet each margin in turn, recording each cell's largest relative correction in ``miss``."""
    cells = cells.withColumn("miss", F.lit(0.0))
    for index, name in enumerate(margins):
        labelled = cells.withColumn("label", _label(name))
        expected_tokens = labelled.groupBy("label").agg(
            F.sum(F.col("rate") * F.col("tokens")).alias("drawn")
        )
        factor = F.col(f"target_{index}") / F.col("drawn")
        updates = {
            "rate": F.col("rate") * factor,
            "miss": F.greatest("miss", F.abs(factor - 1)),
        }
        cells = (
            labelled.join(expected_tokens, "label")
            .withColumns(updates)
            .drop("label", "drawn")
        )
    return cells


def fit_mixture(
    docs: DataFrame,
    margins: Mapping[str, Margin],
    token_share: float = 0.5,
    tolerance: float = 1e-3,
    max_sweeps: int = 30,
) -> Mixture:
    """Fit sampling rates that yield ``token_share`` of all tokens and meet every margin in expectation.

    Tokens are split on ASCII whitespace, and duplicate rows are counted each time. Cells with no tokens or with
    a zero-share label get no rate. If the targets conflict, ``converged`` is false and only the last margin is
    guaranteed to be met. A corpus without tokens produces no rates.
    """
    if token_share <= 0 or max_sweeps < 1 or not margins:
        raise ValueError(
            "A mixture needs a margin, a positive share of tokens and at least one sweep"
        )
    with Staging(docs.sparkSession, "raking") as staging:
        profiles = docs.select(_document_profile(margins)).select("profile.*")
        cells = staging.store(
            profiles.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
        )
        n_cells, n_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
        for name, margin in margins.items():
            cells = cells.filter(
                (F.col("tokens") > 0)
                & (margin.demand(F.col("cell")[name], F.col("tokens")) > 0)
            )
        initial_cells = _with_targets(
            cells, margins, token_share * (n_tokens or 0)
        ).withColumn("rate", F.lit(1.0))
        cells = staging.store(initial_cells.repartition(1 + n_cells // CELLS_PER_TASK))
        for sweeps in range(1, max_sweeps + 1):
            previous_cells, cells = cells, staging.store(_rescale_rates(cells, margins))
            staging.release(previous_cells)
            max_error = cells.agg(F.max("miss")).first()[0] or 0.0
            if max_error <= tolerance:
                break
        rates = stored(cells.select("cell", "tokens", "rate"), "mixture")
    return Mixture(margins, rates, sweeps, max_error, max_error <= tolerance)


def _sample_copies(docs: DataFrame, mixture: Mixture, seed: int) -> DataFrame:
    """Return each input ``row`` with its ``cell``, ``tokens``, ``rate`` and number of sampled ``copies``."""
    uniform = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), document_key()), 64 - DRAW_BITS
    ) / float(2**DRAW_BITS)
    profiled = docs.select(
        F.struct("*").alias("row"),
        uniform.alias("luck"),
        _document_profile(mixture.margins),
    )
    rows = profiled.select(
        "row", "luck", "profile.*", F.to_json("profile.cell").alias("cell_name")
    )
    rates = mixture.rates.select(F.to_json("cell").alias("cell_name"), "rate")
    rate = F.when(F.col("tokens") > 0, F.coalesce("rate", F.lit(0.0))).otherwise(0.0)
    copies = F.floor(rate) + (F.col("luck") < rate - F.floor(rate)).cast("int")
    return lookup_join(rows, rates, ["cell_name"], "left").withColumns(
        {"rate": rate, "copies": copies}
    )


def mixture_report(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return each row's ``doc_id``, ``cell`` labels, ``n_tokens``, ``rate`` and number of sampled ``copies``.

    A rate below 1 is the probability of one copy; a rate of 2.3 means two copies, or three with probability
    0.3. Sampling hashes the seed and the document, so it is deterministic across retries and duplicate rows.
    Null and empty texts are never sampled.
    """
    return _sample_copies(docs, mixture, seed).select(
        "row.doc_id", "cell", F.col("tokens").alias("n_tokens"), "rate", "copies"
    )


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return each row sampled by :func:`mixture_report` once, adding or overwriting the ``copies`` column."""
    sampled = _sample_copies(docs, mixture, seed).filter("copies > 0")
    return sampled.select(
        F.col("row").withField("copies", F.col("copies")).alias("row")
    ).select("row.*")
