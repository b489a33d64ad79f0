"""Mixing documents to target shares of domains that each document belongs to in part."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.session import materialize

WORD_BUCKETS = 1 << 15
PRIOR_COUNT = 2.0
MAX_LOG_ODDS = 24.0
POSTERIOR_STEPS = 64
TOLERANCE = 1e-4
TOKEN_EDGES = r"\s+|(?<=\p{L})(?=[^\p{L}\s])"


def domain_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from quality and toxicity labels: toxic, good or poor. Rows that lack a label are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.where("toxic is not null").select("doc_id", domain.alias("domain")).where("domain is not null")


def document_tokens(docs: DataFrame, of: str = "doc_id") -> DataFrame:
    """(``of``, bucket): the hashed words of every whole text, and the signs after a word as tokens of their own.

    A text without any token has one row with a null bucket.
    """
    token = F.explode(F.split(F.coalesce("text", F.lit("")), TOKEN_EDGES)).alias("token")
    bucket = F.when(F.col("token") != "", F.pmod(F.xxhash64(F.lower("token")), F.lit(WORD_BUCKETS)).cast("int"))
    return docs.select(of, token).select(of, bucket.alias("bucket"))


@dataclass
class DomainClassifier:
    """Log-likelihoods of ``WORD_BUCKETS`` hashed tokens in each domain, relative to all domains together."""

    domains: list[str]
    priors: list[float]
    weights: list[list[float]]

    @classmethod
    def learn(cls, docs: DataFrame, labelled: DataFrame) -> DomainClassifier:
        """Counts the tokens of all labelled documents. What returns to the caller is one number a domain and bucket."""
        known = labelled.groupBy("doc_id").agg(F.min("domain").alias("domain"))
        counts = (
            document_tokens(docs.select("doc_id", "text").join(known.hint("merge"), "doc_id"), "domain")
            .where("bucket is not null")
            .groupBy("domain", "bucket")
            .agg(F.count("*").alias("n"))
            .collect()
        )
        domains = sorted({r["domain"] for r in counts})
        if not domains:
            return cls(["unlabelled"], [1.0], [[0.0] * WORD_BUCKETS])
        by_domain = {d: [0] * WORD_BUCKETS for d in domains}
        for r in counts:
            by_domain[r["domain"]][r["bucket"]] += r["n"]
        totals = {d: sum(v) for d, v in by_domain.items()}
        everything = sum(totals.values())
        shares = [sum(by_domain[d][b] for d in domains) / everything for b in range(WORD_BUCKETS)]
        weights = [
            [math.log((n + PRIOR_COUNT) / (totals[d] * share + PRIOR_COUNT)) for n, share in zip(by_domain[d], shares)]
            for d in domains
        ]
        return cls(domains, [totals[d] / everything for d in domains], weights)

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """(doc_id, tokens, posteriors): each document's number of tokens and its probability of each domain."""

        def evidence(weights: list[float]) -> Column:
            table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
            return F.sum(F.get(table, F.col("bucket")))

        sums = [evidence(w).alias(f"evidence_{i}") for i, w in enumerate(self.weights)]
        scored = document_tokens(docs).groupBy("doc_id").agg(F.count("bucket").alias("tokens"), *sums)
        logs = F.array(*[F.coalesce(f"evidence_{i}", F.lit(0.0)) for i in range(len(self.domains))])
        highest = F.array_max(logs)
        odds = F.array(
            *[F.lit(p) * F.exp(F.greatest(logs[i] - highest, F.lit(-MAX_LOG_ODDS))) for i, p in enumerate(self.priors)]
        )
        total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
        return scored.withColumn("odds", odds).select(
            "doc_id", "tokens", F.transform("odds", lambda x: x / total).alias("posteriors")
        )


def fit_rates(members: DataFrame, targets: list[float]) -> DataFrame:
    """Adds ``rate``, how often to take each document so that the domains' expected tokens meet ``targets``.

    ``members`` has (tokens, posteriors); ``targets`` are tokens for each domain. Minimises the squared gaps, each
    relative to what the domain holds, over rates of 0 or more, by projected gradient steps from a rate of 1.
    Documents with equal posteriors (in steps of 1/64) take the same steps, so the sums behind a step run over one
    row for each such cell. Domains that hold nothing cannot be met and are left out. Steps go on until
    none changes an expected total by more than a ten-thousandth of all tokens.
    """
    n = len(targets)
    rounded = members.withColumn("cell", F.transform("posteriors", lambda p: F.round(p * POSTERIOR_STEPS) / POSTERIOR_STEPS))
    cells = rounded.groupBy("cell").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    cells = materialize(cells, "posterior-cells")

    def rate(steps: list[list[float]]) -> Column:
        text = ";".join(",".join(map(repr, s)) for s in steps)
        taken = F.transform(F.split(F.lit(text), ";"), lambda s: F.split(s, ",").cast("array<double>"))

        def move(r: Column, step: Column) -> Column:
            along = sum((F.col("cell")[i] * step[i] for i in range(n)), F.lit(0.0))
            return F.greatest(F.lit(0.0), r - along)

        return F.aggregate(taken, F.lit(1.0), move) if steps else F.lit(1.0)

    def totals(steps: list[list[float]]) -> list[float]:
        sums = [F.sum(F.col("tokens") * F.col("cell")[i] * F.col("rate")) for i in range(n)]
        return [x or 0.0 for x in cells.withColumn("rate", rate(steps)).agg(*sums).first()]

    held = expected = totals([])
    steps: list[list[float]] = []
    while sum(held):
        steps.append([(e - t) / h if h else 0.0 for e, t, h in zip(expected, targets, held)])
        before, expected = expected, totals(steps)
        if max(abs(a - b) for a, b in zip(before, expected)) <= TOLERANCE * sum(held):
            break
    return rounded.withColumn("rate", rate(steps)).drop("cell")


def mix_documents(docs: DataFrame, labelled: DataFrame, shares: dict[str, float]) -> DataFrame:
    """How often to take each document so that domains get their target ``shares`` of all tokens.

    A classifier learnt from ``labelled`` (doc_id, domain) gives every document a probability for each domain, and
    its tokens count for the domains in that proportion. Returns doc_id, tokens, ``posteriors`` (domain to
    probability), ``rate`` and ``copies``: the rate rounded up or down by a hash of doc_id, so that copies meet
    the rates on average. Domains missing from ``shares`` get nothing; if no domain has a share, or no document a label,
    the mix stays as it is. A text that is null or empty has 0 tokens
    and the domains' overall shares as posteriors. Rows that repeat a doc_id count as one document.
    """
    classifier = DomainClassifier.learn(docs, labelled)
    members = materialize(classifier.posteriors(docs), "domain-posteriors")
    total = members.agg(F.sum("tokens")).first()[0] or 0
    weights = [shares.get(d, 0.0) for d in classifier.domains]
    if not any(weights):
        weights = classifier.priors
    rated = fit_rates(members, [w / sum(weights) * total for w in weights])
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    return rated.select(
        "doc_id",
        "tokens",
        F.map_from_arrays(F.array(*map(F.lit, classifier.domains)), "posteriors").alias("posteriors"),
        "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"),
    )
