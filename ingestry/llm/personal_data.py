"""Finding and masking personal data by weak supervision.

Candidates are found with wide patterns.  Three labelers then vote on each:
strict patterns, a gazetteer of words that name the kind of data, and the
context that the candidate stands in.  Expectation-maximisation estimates how
reliable each labeler is from how the votes of the whole corpus agree, and its
soft labels train the classifier that decides on the spans.  What the strict
patterns find always stays.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestry.llm.tables import saved

KINDS = ["email", "ip", "card", "phone"]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Numbers in groups, as phone numbers without a country code are written.
_WIDE_PHONE = re.compile(r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z-])")

#: Words that announce each kind, in the languages of the corpus.
GAZETTEER = {
    "email": {"email", "e-mail", "mail", "contact", "correo", "courriel", "kontakt"},
    "ip": {"ip", "address", "host", "server", "adresse", "servidor", "serveur"},
    "card": {"card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta", "kreditkarte"},
    "phone": {"phone", "tel", "call", "mobile", "fax", "telefon", "telefono", "telephone"},
}
_WORD = re.compile(r"[^\W\d_][\w-]*")
#: Characters before a candidate in which the gazetteer is looked up.
_NEAR = 40


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of what the strict patterns find, sorted.

    Per kind, matches are the leftmost ones that don't overlap; a match that
    fails its check is dropped and not tried again in another form.
    """
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        # The local part reaches back as far as its characters do.
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for match in _IP.finditer(text):
        if all(len(x) < 4 and int(x or "0") < 256 for x in (part.lstrip("0") for part in match[0].split("."))):
            found.append((match.start(), 1, match.end()))
    for match in _DIGITS.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind number, end, votes) of every candidate, sorted.

    votes has two bits a labeler: 0 abstains, 1 votes against, 2 votes for.
    Lowest bits: strict pattern; then gazetteer; then context.
    """
    strict = strict_spans(text)
    spans = [(*span, True) for span in strict]
    taken = sorted((a, b) for a, _, b in strict)
    wide = [(m.start(), 3, m.end()) for m in _WIDE_PHONE.finditer(text)]
    wide += [(m.start(), 2, m.end()) for m in _DIGITS.finditer(text) if 14 <= sum(map(str.isdigit, m[0])) <= 19]
    starts = np.array([a for a, _ in taken] or [0])
    ends = np.maximum.accumulate([b for _, b in taken] or [0])
    for a, kind, b in wide:
        before = int(np.searchsorted(starts, b))
        if not (taken and before and ends[before - 1] > a):
            spans.append((a, kind, b, False))
    out = []
    for a, kind, b, sure in sorted(spans):
        near = {word.lower() for word in _WORD.findall(text[max(0, a - _NEAR):a])}
        named = [i for i, name in enumerate(KINDS) if near & GAZETTEER[name]]
        gazetteer = 0 if not named else 2 if kind in named else 1
        # Data stands apart from the text around it; a part of code or of a
        # longer number does not.
        apart = (a == 0 or text[a - 1].isspace() or text[a - 1] in "(<[:,;\"'") and (
            b == len(text) or text[b].isspace() or text[b] in ")>],.;:!?\"'")
        out.append((a, kind, b, (2 if sure else 1) | gazetteer << 2 | (2 if apart else 1) << 4))
    return out


def _candidates(texts: pa.Array) -> pa.Array:
    names = ("start", "kind", "stop", "votes")
    return pa.array([[dict(zip(names, x)) for x in candidates(text)] if text else [] for text in texts.to_pylist()],
                    pa.list_(pa.struct([(name, pa.int32()) for name in names])))


def _votes(pattern: np.ndarray) -> np.ndarray:
    return np.stack([(pattern >> shift) & 3 for shift in (0, 2, 4)], 1)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that candidates of each vote pattern are personal data.

    Expectation-maximisation over pattern counts, which say the same as all
    votes one by one.  It starts from the majority of the votes; of equal
    votes, the strict pattern's counts more.
    """
    votes = _votes(patterns)
    truth = np.clip(0.5 + ((votes == 2).sum(1) - (votes == 1).sum(1)) / 6 + np.where(votes[:, 0] == 2, 0.1, -0.2), 0.05, 0.95)
    for _ in range(rounds):
        prior = np.clip((truth * counts).sum() / max(1, counts.sum()), 0.01, 0.99)
        odds = np.full(len(patterns), np.log(prior / (1 - prior)))
        for each in votes.T:
            for value in (0, 1, 2):
                here = each == value
                # One count of each outcome keeps rare votes from being certain.
                good = ((truth * counts)[here].sum() + 1) / ((truth * counts).sum() + 3)
                bad = (((1 - truth) * counts)[here].sum() + 1) / (((1 - truth) * counts).sum() + 3)
                odds[here] += np.log(good / bad)
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def train(kinds: np.ndarray, patterns: np.ndarray, counts: np.ndarray, truth: np.ndarray, steps: int = 300) -> np.ndarray:
    """Scores of a logistic span classifier for each (kind, pattern), trained
    on the soft labels `truth`."""
    features = np.concatenate([np.eye(len(KINDS))[kinds]] + [np.eye(3)[v] for v in _votes(patterns).T], 1)
    weights = np.zeros(features.shape[1])
    share = counts / max(1, counts.sum())
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-features @ weights))
        weights += 2.0 * features.T @ (share * (truth - guess)) - 1e-4 * weights
    return 1 / (1 + np.exp(-features @ weights))


def with_personal_spans(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """`docs` with `personal_spans`: array of (start, kind, stop, strict), in
    code points with the end exclusive, sorted by start and kind.

    Strict spans always stay; others do if the classifier's score reaches
    `threshold`.  Null and empty texts have none.  A column of that name is
    replaced.
    """
    found = saved(docs.withColumn("personal_spans", F.arrow_udf(
        _candidates, "array<struct<start: int, kind: int, stop: int, votes: int>>")(text_col)), "candidates")
    # A few dozen vote patterns at most, however large the corpus.
    seen = found.select(F.explode("personal_spans").alias("s")).groupBy("s.kind", "s.votes").count().toPandas()
    if len(seen):
        kinds, patterns, counts = (seen[c].to_numpy(np.int64) for c in ("kind", "votes", "count"))
        truth = np.zeros(len(seen))
        for kind in np.unique(kinds):
            truth[kinds == kind] = estimate(patterns[kinds == kind], counts[kinds == kind])
        scores = train(kinds, patterns, counts, truth)
        accepted = [int(k << 8 | p) for k, p, score in zip(kinds, patterns, scores) if score >= threshold]
    else:
        accepted = []

    def stays(span):
        strict = span["votes"].bitwiseAND(3) == 2
        return (strict | (span["kind"] * 256 + span["votes"]).isin(accepted)) if accepted else strict

    return found.withColumn("personal_spans", F.transform(F.filter("personal_spans", stays), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop"),
        (s["votes"].bitwiseAND(3) == 2).alias("strict"))))


def _masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        if text and found:
            parts, done = [], 0
            for span in found:
                if span["stop"] > done:
                    if span["start"] >= done:
                        parts += [text[done:span["start"]], f"<{KINDS[span['kind']].upper()}>"]
                    done = span["stop"]
            text = "".join([*parts, text[done:]])
        out.append(text)
    return pa.array(out, pa.string())


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with every span replaced by its kind, like `<EMAIL>`.  Spans that
    overlap become one, named by the first.  Null texts stay null."""
    found = with_personal_spans(docs.withColumnRenamed("personal_spans", "_personal_spans"), text_col)
    return found.withColumn(text_col, F.arrow_udf(_masked, "string")(text_col, "personal_spans")).drop("personal_spans").withColumnRenamed(
        "_personal_spans", "personal_spans")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of strict matches of each kind in each document, a digest of
    where they are, and all spans found."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_personal_spans(docs)
    strict = F.filter("personal_spans", lambda s: s["strict"])
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")

    def number(kind: int):
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")

    counts = [number(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"),
                        listed(F.col("personal_spans")).alias("spans"))
