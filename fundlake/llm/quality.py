"""Quality rules whose cutoffs are certified on labelled documents.

A document fails the fixed rules if it is very short or mostly repeats
itself. Beyond these, each document gets a junk score: the largest share of
it that is symbols, capitals or repeated word windows (repeated lines show up
as such windows). The cutoff on that score is chosen per stratum (by default the language) from
labelled documents: a cutoff may be used only if an exact binomial test shows
that it rejects at most ``max_false_rejection`` of the stratum's good
documents. The test level is divided among the strata, and within a stratum
cutoffs are tested from the most lenient on, stopping at the first that fails
(fixed-sequence testing), so the guarantee holds for all of them together
with probability ``1 - level``. A stratum with too few labels has no cutoff
and keeps every document that passes the fixed rules."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import by_text, stored, words

_SPACES = "\t\n\x0b\x0c\r "
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
BINS = 100
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_capitals long"
)


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in MEASURES; a null text counts as empty."""
    text = text or ""
    raw = text.encode()
    found = words(text)
    word_chars = len(text) - sum(map(text.count, _SPACES))
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    windows = list(zip(found, found[1:], found[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, end = Counter(windows), 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return (
        len(found), word_chars, len(raw) - len(raw.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
        repeated, len(raw) - len(raw.translate(None, _CAPITALS)),
    )


def _share(part: str, whole: str):
    return F.least(F.lit(1.0), F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)))


def certified(rejected: int, good: int, limit: float, level: float) -> bool:
    """Whether ``rejected`` of ``good`` shows a rejection rate of at most ``limit``.

    True if so few rejections would have a probability of at most ``level``
    at a rate of exactly ``limit`` (the exact binomial bound)."""
    if good == 0:
        return False
    log = [
        math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
        + k * math.log(limit) + (good - k) * math.log1p(-limit)
        for k in range(rejected + 1)
    ]
    return rejected < limit * good and math.fsum(map(math.exp, log)) <= level


def choose_cutoffs(
    counts: list[tuple[str | None, int, int, int]], max_false_rejection: float, level: float, cost: float
) -> dict[str | None, int]:
    """Per stratum the bin from which on documents are rejected.

    ``counts`` has rows (stratum, bin, good, bad). Of the certified cutoffs
    the one with the most rejected bad documents less ``cost`` times the
    rejected good ones wins; among equals, the middle of the first run."""
    strata: dict[str | None, dict[int, tuple[int, int]]] = defaultdict(dict)
    for stratum, at, good, bad in counts:
        strata[stratum][at] = (good, bad)
    chosen = {}
    for stratum, bins in strata.items():
        total = sum(good for good, _ in bins.values())
        good = bad = 0
        gains = {}
        for cut in range(BINS, 0, -1):
            more = bins.get(cut, (0, 0))
            good, bad = good + more[0], bad + more[1]
            if not certified(good, total, max_false_rejection, level / len(strata)):
                break
            gains[cut] = bad - cost * good
        if gains and (best := max(gains.values())) > 0:
            run = [cut for cut, gain in gains.items() if gain == best]
            run = [cut for k, cut in enumerate(run) if run[0] - cut == k]
            chosen[stratum] = run[len(run) // 2]
    return chosen


def _measured(text: str = "text") -> Column:
    return by_text(measure, MEASURES)(text)


def _judged(stratum: str) -> dict[str, Column]:
    """Columns that follow from the counts of a text, held in a column ``m``."""
    junk = F.greatest(
        _share("m.n_symbols", "m.n_words"), _share("m.n_capitals", "m.word_chars"), _share("m.n_repeat_words", "m.n_words")
    )
    return {
        "stratum": F.col(stratum), "junk": F.floor(junk * BINS).cast("int"),
        "base_failed": (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words")),
    }


def _is_kept(cutoffs: dict[str | None, int], stratum: Column, junk: Column, base_failed: Column) -> Column:
    rejected = base_failed
    for value, cut in cutoffs.items():
        rejected = rejected | (stratum.eqNullSafe(F.lit(value)) & (junk >= cut))
    return ~rejected


def fit_cutoffs(scored: DataFrame, labels: DataFrame, max_false_rejection: float, level: float, cost: float) -> dict[str | None, int]:
    """Cutoffs by stratum for rows (doc_id, stratum, junk, base_failed) and their labels."""
    known = labels.filter("quality in (0, 1)").select("doc_id", "quality").distinct()
    counts = (
        scored.filter(~F.col("base_failed")).join(known, "doc_id").groupBy("stratum", "junk")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
    return choose_cutoffs([tuple(row) for row in counts.collect()], max_false_rejection, level, cost)


def judge(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    level: float = 0.05,
    cost: float = 10.0,
) -> DataFrame:
    """Documents with their counts, ``base_failed``, ``junk`` (0 to 100) and ``kept``.

    ``documents`` needs doc_id, text and the stratum column, ``labels`` needs
    doc_id and quality (1 good, 0 bad). Null texts count as empty and fail
    the fixed rules; labels that are null, or whose id is null or unknown, are
    not used, and an id labelled both ways counts as each. A null stratum is a
    stratum of its own. Every input row gives one row."""
    measured = documents.select("doc_id", F.col(stratum).alias("stratum"), _measured().alias("m"))
    scored = stored(measured.withColumns(_judged("stratum")).select("doc_id", "stratum", "m.*", "base_failed", "junk"), "quality")
    cutoffs = fit_cutoffs(scored, labels, max_false_rejection, level, cost)
    return scored.withColumn("kept", _is_kept(cutoffs, *map(F.col, ("stratum", "junk", "base_failed"))))


def keep_good(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    level: float = 0.05,
    cost: float = 10.0,
) -> DataFrame:
    """The rows of ``documents`` that ``judge`` keeps, with all their columns.

    Texts are measured once for the cutoffs and once more where they are
    filtered, so that none of them is shuffled. Each row is judged by itself."""
    columns = _judged("row." + stratum)
    rows = documents.select(F.struct("*").alias("row"), _measured().alias("m"))
    scored = rows.select(F.col("row.doc_id").alias("doc_id"), *(column.alias(name) for name, column in columns.items()))
    cutoffs = fit_cutoffs(scored, labels, max_false_rejection, level, cost)
    return rows.filter(_is_kept(cutoffs, columns["stratum"], columns["junk"], columns["base_failed"])).select("row.*")
