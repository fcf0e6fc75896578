"""Quality classifier: a document's own evidence, tempered by its site.

A logistic regression on the form of a text (repetition, punctuation, word
lengths) gives each document a probability of being good. Sites and their sections
get posteriors from the documents they hold: the more documents, the more a site's
own average counts, and sparse sites shrink towards the average of all. How fast
they shrink is itself estimated from how much sites differ (empirical Bayes). The
final score adds to the document's log odds what its section's posterior says
beyond the global average.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.texts import per_text, read_table, text_bytes
from tallyspark.sinks.publish import stage

FEATURES = ("length", "marks", "repeats", "variety", "digits", "capitals", "word_length", "pipes", "same_lines", "most_common")
# Labelled rows that training looks at, at most.
TRAIN_ROWS = 20_000
# Share of a site's evidence that may move a document, and the score that it must reach.
SITE_WEIGHT, LEAST = 0.5, 0.2
CLASSES = np.zeros((256, 4), np.int64)
CLASSES[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'-\""], 0] = 1
CLASSES[0x30:0x3A, 1] = 1
CLASSES[0x41:0x5B, 2] = 1
CLASSES[ord("|"), 3] = 1


def text_form(text: bytes) -> tuple[float, ...]:
    """Numbers that describe the form of a text, in the order of FEATURES."""
    words, n = text.split(), max(len(text), 1)
    marks, digits, capitals, pipes = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ CLASSES / n
    w = max(len(words), 1)
    lines = [line for line in text.split(b"\n") if line]
    seen = Counter(words)
    return (float(np.log1p(len(words))), float(marks) * 10, sum(map(eq, words, words[1:])) / w * 4,
            len(seen) / w ** 0.9, float(digits) * 10, float(capitals) * 5, (n - w) / w / 10, float(pipes) * 20,
            1 - len(set(lines)) / max(len(lines), 1), max(seen.values(), default=0) / w * 4)


@dataclass(frozen=True)
class Model:
    """Logistic regression on standardised features and their squares."""

    means: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]

    def good(self, text: bytes) -> tuple[float]:
        """Probability that a text is good."""
        z = [(x - m) / s for x, m, s in zip(text_form(text), self.means, self.scales)]
        total = float(np.dot(self.weights, [*z, *(x * x for x in z), 1.0]))
        return (float(1 / (1 + np.exp(-np.clip(total, -13, 13)))),)


def train(forms: np.ndarray, good: np.ndarray, ridge: float = 0.5, steps: int = 30) -> Model:
    """Fit by Newton steps. Without both classes, every text is as good as the labels say."""
    n_weights = 2 * len(FEATURES) + 1
    if len(set(good.tolist())) < 2:
        flat = np.zeros(n_weights)
        flat[-1] = 2.0 if good.all() else -2.0
        return Model((0.0,) * len(FEATURES), (1.0,) * len(FEATURES), tuple(flat.tolist()))
    means, scales = forms.mean(0), forms.std(0) + 1e-3
    z = (forms - means) / scales
    z = np.column_stack([z, z ** 2, np.ones(len(z))])
    weights = np.zeros(n_weights)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        bend = z.T @ (z * (p * (1 - p))[:, None]) + ridge * np.eye(n_weights)
        weights += np.linalg.solve(bend, z.T @ (good - p) - ridge * weights)
    return Model(tuple(means.tolist()), tuple(scales.tolist()), tuple(weights.tolist()))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> Model:
    """Train on up to ``rows`` labelled documents, chosen by a hash of their ids.
    ``labels`` has ``doc_id`` and ``quality`` (1 is good)."""
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    form = per_text("form array<double>")(lambda text: (list(text_form(text)),))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("quality", form(text_bytes())["form"].alias("form")).collect())
    sample.sort()
    return train(np.array([r["form"] for r in sample]).reshape(-1, len(FEATURES)),
                 np.array([r["quality"] for r in sample]))


def add_evidence(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``evidence``, each document's own probability of being good. A null text counts as empty."""
    return docs.withColumn("evidence", per_text("good double")(model.good)(text_bytes())["good"])


def pull(groups: DataFrame, within: str) -> float:
    """How many documents a parent's average counts for in its groups' posteriors:
    the variance inside groups over that between them. ``groups`` has ``n``, ``total``
    and ``squares`` of the evidence; ``within`` is the parent's average."""
    mean = F.col("total") / F.col("n")
    row = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") * F.col("n")).alias("n2"),
        F.sum(F.col("squares") - F.col("n") * mean * mean).alias("inside"),
        F.sum(F.col("n") * (mean - F.expr(within)) ** 2).alias("between")).first()
    if not row["n"] or row["n"] <= row["groups"] or row["groups"] < 2:
        return 100.0
    inside = max(row["inside"] / (row["n"] - row["groups"]), 1e-9)
    between = (row["between"] - (row["groups"] - 1) * inside) / (row["n"] - row["n2"] / row["n"])
    return float(np.clip(inside / max(between, 1e-12), 1.0, 1e9))


def site_posteriors(evidence: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """One row for each section of each site: ``site_rate``, ``section_rate`` and the
    ``global_rate``. Nulls are a site or section of their own."""
    sums = [F.count("*").alias("n"), F.sum("evidence").alias("total"),
            F.sum(F.col("evidence") * F.col("evidence")).alias("squares")]
    sections = stage(evidence.groupBy(F.col(site).alias("site"), F.col(section).alias("section")).agg(*sums), "section-sums")
    sites = sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    overall = sites.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    strength = pull(sites, repr(overall))
    sites = sites.select(F.col("site").alias("own"), (F.col("total") / F.col("n")).alias("site_mean"),
                         ((F.col("total") + strength * overall) / (F.col("n") + strength)).alias("site_rate"))
    sections = sections.join(sites, sections["site"].eqNullSafe(sites["own"])).drop("own")
    strength = pull(sections, "site_mean")
    rate = (F.col("total") + strength * F.col("site_rate")) / (F.col("n") + strength)
    return stage(sections.select("site", "section", "site_rate", rate.alias("section_rate"), F.lit(overall).alias("global_rate")), "posteriors")


def log_odds(p: Column, least: float) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - least)), F.lit(least))
    return F.log(p / (1 - p))


def judge(evidence: DataFrame, posteriors: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """Add ``quality``: a struct of score (0 to 1), keep, and the rates it rests on.

    A site can lower or raise a document's log odds by 4 at most, so a clearly good
    document on a bad site stays.
    """
    columns = [c for c in evidence.columns if c not in ("evidence", "quality")]
    rows = evidence.select(F.struct(*columns).alias("row"), "evidence", F.col(site).alias("a"), F.col(section).alias("b"))
    joined = rows.join(posteriors, rows["a"].eqNullSafe(posteriors["site"]) & rows["b"].eqNullSafe(posteriors["section"]))
    odds = (log_odds(F.col("evidence"), 1e-6)
            + SITE_WEIGHT * (log_odds(F.col("section_rate"), 0.02) - log_odds(F.col("global_rate"), 0.02)))
    score = 1 / (1 + F.exp(-odds))
    return joined.select("row.*", F.struct(
        score.alias("score"), (score >= LEAST).alias("keep"), "evidence", "site_rate", "section_rate").alias("quality"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, with the same columns and values
    whatever these are called.

    Texts are scored once. Only their digests are written with the scores, since rows equal
    in text, source and language are judged alike."""
    key = [F.md5(text_bytes()).alias("digest"), F.col("source"), F.col("lang")]
    scored = add_evidence(docs.select("text", "source", "lang"), fit_quality(docs, labels))
    evidence = stage(scored.select(*key, "evidence"), "quality-evidence")
    keep = F.coalesce(F.col("quality.keep"), F.lit(False))
    bad = judge(evidence, site_posteriors(evidence)).where(~keep).select("digest", "source", "lang").distinct()
    rows = docs.select(F.struct("*").alias("row"), *key)
    same = ((rows["digest"] == bad["digest"]) & rows["source"].eqNullSafe(bad["source"])
            & rows["lang"].eqNullSafe(bad["lang"]))
    return rows.join(bad, same, "left_anti").select("row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether a corpus should keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    evidence = stage(add_evidence(docs, model).drop("text"), "quality-evidence")
    return judge(evidence, site_posteriors(evidence)).select("doc_id", "quality.*")
