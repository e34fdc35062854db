"""Quality rules on documents, with a verdict on the hosts they come from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.storage import add_from_text, documents, stored, unused

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MEASURES = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint>"
# A document fails with fewer words, or more than this percentage of words in repeated windows.
LEAST_WORDS = 20
MOST_REPEATED = 30
# A host is rejected if more than this share of its documents is expected to fail.
MOST_FAILURES = 0.5
# The prior never outweighs this many documents, so a host with many is judged by its own.
MOST_PRIOR = 100.0


def repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """For each text, its words inside a window of ``WINDOW`` words that occurs at least twice there.

    Exact: windows get numbers by joining the numbers of their halves, starting from single words.
    """
    lengths = np.array([len(w) for w in words], np.int64)
    flat = [w for own in words for w in own]
    if len(flat) <= WINDOW:
        return np.zeros(len(words), np.int64)
    number = {w: i for i, w in enumerate(dict.fromkeys(flat))}
    code = np.fromiter(map(number.__getitem__, flat), np.int64, len(flat))
    text = np.repeat(np.arange(len(words)), lengths)
    size = 1
    while size < WINDOW:
        joined = code[:-size] * (code.max() + 1) + code[size:]
        code = np.unique(joined, return_inverse=True)[1]
        size *= 2
    start = np.flatnonzero(text[: len(code)] == text[WINDOW - 1:])
    _, group, count = np.unique(text[start] * (code.max() + 1) + code[start], return_inverse=True, return_counts=True)
    again = start[count[group] > 1]
    edge = np.zeros(len(flat) + 1, np.int64)
    edge[again] += 1
    edge[again + WINDOW] -= 1
    return np.bincount(text[np.cumsum(edge[:-1]) > 0], minlength=len(words))


def measure(texts: pa.Array) -> pa.Array:
    """The measures of each text; a null text has no words. Words end at ASCII white space."""
    texts = [t or b"" for t in texts.to_pylist()]
    words = [t.split() for t in texts]
    lines = [[x for x in t.split(b"\n") if x and not x.isspace()] for t in texts]
    return pa.StructArray.from_arrays([
        pa.array([len(w) for w in words], pa.int64()),
        pa.array([len(b"".join(w).decode()) for w in words], pa.int64()),
        pa.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], pa.int64()),
        pa.array([len(x) - len(set(x)) for x in lines], pa.int64()),
        pa.array(repeated_words(words), pa.int64()),
    ], ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])


def add_measures(docs: DataFrame, text: str = "text", out: str = "quality") -> DataFrame:
    """Add the measures and ``failed`` as one struct column; all other columns stay."""
    measured = add_from_text(docs, text, out, MEASURES, measure)
    m = F.col(out)
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED * m["n_words"])
    return measured.withColumn(out, m.withField("failed", failed))


def likeness(hosts: int, documents: float, squares: float, failures: int, between: float) -> float:
    """How alike documents of one host are: the correlation of their failures, from 0 to a half.

    By moments: the spread of the hosts' rates about the overall one, less what chance contributes.
    ``squares`` sums the hosts' squared numbers of documents, ``between`` their failures squared per document.
    """
    if not documents or not 0 < failures < documents:
        return 0.0
    overall = failures / documents
    spread = (between - failures * overall) / (overall * (1 - overall))
    room = documents - squares / documents - (hosts - 1)
    return min(max((spread - (hosts - 1)) / room, 0.0), 0.5) if room > 0 else 0.0


def host_verdicts(rows: DataFrame, host: str, failed: str, most: float = MOST_FAILURES) -> DataFrame:
    """host, documents, failures, rate (shrunk) and rejected for every host; no host is one host.

    Each host's failure rate is drawn towards that of all hosts: a beta prior counts as so many
    documents more. Its weight comes from how much more the hosts' rates differ than chance alone would
    make them with their numbers of documents. If they do not, one host tells nothing of its own.
    """
    hosts = rows.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("documents"), F.sum(F.col(failed).cast("long")).alias("failures"))
    n, f = F.col("documents").cast("double"), F.col("failures")
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(n * n).alias("squares"), F.sum(f).alias("f"),
                     F.sum(f * f / n).alias("between")).first()
    alike = likeness(sums["hosts"], sums["n"] or 0.0, sums["squares"] or 0.0, sums["f"] or 0, sums["between"] or 0.0)
    # The mean rate of hosts: large ones count for more, but less so the more hosts differ.
    share = n / (1 + alike * (n - 1))
    mean = hosts.agg(F.sum(share * f / n) / F.sum(share)).first()[0] or 0.0
    weight = min(1 / alike - 1, MOST_PRIOR) if alike else MOST_PRIOR
    rate = (f + mean * weight) / (n + weight)
    return hosts.select("host", "documents", "failures", rate.alias("rate"), (rate > most).alias("rejected"))


def add_kept(measured: DataFrame, host: str, quality: str = "quality", out: str = "kept") -> DataFrame:
    """Add ``out``: true unless the document fails by itself or its host is rejected.

    ``measured`` comes from :func:`add_measures` and is read twice.
    """
    flags = measured.select(F.col(host).alias("host"), F.col(quality)["failed"].alias("failed"))
    name, rejected = unused(measured, "_host"), unused(measured, "_rejected")
    bad = host_verdicts(flags, "host", "failed").where("rejected").select(F.col("host").alias(name), F.lit(True).alias(rejected))
    joined = measured.join(bad, F.col(host).eqNullSafe(F.col(name)), "left")
    return joined.withColumn(out, ~F.col(quality)["failed"] & F.col(rejected).isNull()).drop(name, rejected)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document; its source is the host."""
    measured = stored(add_measures(documents(spark, data_dir).select("doc_id", "source", "text")).drop("text"), "quality")
    q = F.col("quality")
    return add_kept(measured, "source").select(
        "doc_id", *[q[m].alias(m) for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        q["failed"].alias("base_failed"), "kept")
