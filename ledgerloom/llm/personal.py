"""Find personal data in text.

E-mail addresses, IP addresses, card numbers and phone numbers follow from fixed patterns. Other
strings that look private (account numbers, access tokens) are found by weak supervision: three
labellers vote on every candidate - a pattern of the string, a list of telling words before it,
and the signs around it. Candidates are long strings with digits anywhere and, right after a
telling word, also short ones and ones with separators. Expectation-maximisation estimates how reliable they are from how they
agree; the labels it arrives at train a linear classifier of hashed features, which decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.quality import BAD, GOOD, NO_OPINION, fit_label_model
from ledgerloom.llm.storage import stored

KINDS = ["email", "ip", "card", "phone", "account", "secret"]
#: Words that announce a private string.
PHONES = {"cell", "fax", "mobile", "phone", "tel", "telephone"}
NUMBERED = {"account", "card", "iban", "passport", "ssn"} | PHONES
PASSWORDS = {"passwd", "password", "pwd"}
TELLING = {"api", "apikey", "auth", "bearer", "key", "pin", "secret", "token"} | NUMBERED | PASSWORDS
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only start where a run of digits starts, which keeps the search linear.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
NUMBER = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
UUID = r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Za-z])"
CANDIDATE = re.compile(rf"(?<![0-9A-Za-z])(?:{UUID}|(?=[A-Za-z]*+[0-9])[0-9A-Za-z]{{12,}}+)")
#: A telling word and what may stand between it and the string.
ANNOUNCED = re.compile(
    rf"(?<![A-Za-z])({'|'.join(sorted(TELLING, key=len, reverse=True))})(?![A-Za-z])"
    r"((?:\x20?(?:numbers?|no|nr|code|is|was)(?![A-Za-z])){0,2}\.?[\x20\t]?[\"']?[\x20\t]?[:=#]?[\x20\t]*+[\"']?)",
    re.IGNORECASE,
)
#: Numbers in groups (``DE00 1234``, ``(555) 123-4567``), passwords up to the next space or quote, and keys.
GROUPED = re.compile(r"\(?[A-Za-z]{0,4}+[0-9][0-9A-Za-z]*+(?:\)?[\x20./-]?(?:[0-9]{2,}+[0-9A-Z]*+|[A-Z]{4}(?=\x20?[0-9])))*+")
PASSWORD = re.compile(r"[^\s\"'<>]{4,64}(?<![.,;:)])")
KEY = re.compile(r"[0-9A-Za-z][0-9A-Za-z_./+~-]{3,}(?<![./-])")
DATE = re.compile(r"(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}")
BUCKETS = 1 << 12


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the data that fixed patterns define; per kind without overlaps."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            spans.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    for m in ADDRESS.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in NUMBER.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def announced_strings(text: str) -> list[tuple[int, int, str]]:
    """(start, end, telling word) of the strings that stand right after a telling word."""
    out, free = [], 0
    for m in ANNOUNCED.finditer(text):
        if m.end() < free:
            continue
        word = m[1].lower()
        found = (GROUPED if word in NUMBERED else PASSWORD if word in PASSWORDS else KEY).match(text, m.end())
        if not found:
            continue
        # Without a digit only a password counts, and only after a sign: "password: abc", not "password reset".
        if any("0" <= c <= "9" for c in found[0]) and len(found[0]) >= 4 or word in PASSWORDS and set(m[2]) & set("\"'=:"):
            out.append((*found.span(), word))
        elif word in NUMBERED | PASSWORDS:
            continue
        # No string is searched twice, which keeps the search linear.
        free = found.end()
    return out


def looks_private(value: str, word: str) -> bool:
    """Whether a string has the form of what ``word`` announces."""
    digits, size = sum("0" <= c <= "9" for c in value), sum(c.isalnum() for c in value)
    if word in NUMBERED:
        return (7 if word in PHONES else 6) <= digits <= 34 and not DATE.fullmatch(value)
    if word == "pin":
        return digits == len(value) <= 8
    if word in PASSWORDS:
        return len(value) >= 6 and (0 < digits or size < len(value))
    return len(value) >= 8 and digits >= len(value) / 4 and not DATE.fullmatch(value)


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[dict]:
    """Strings outside ``taken`` that may be private, with the labellers' votes and hashed features."""
    out = []
    long = [m.span() for m in CANDIDATE.finditer(text)]
    # A long string stands for itself unless an announced one reaches further.
    told = [(a, b, w) for a, b, w in announced_strings(text) if not any(x <= a and b <= y for x, y in long)]
    spans = [(a, b, "") for a, b in long if not any(x < b and a < y for x, y, _ in told)] + told
    for start, end, word in sorted(spans):
        if any(a < end and start < b for _, a, b in taken):
            continue
        value = text[start:end]
        before = re.findall(r"\w+|[^\w\s]", text[max(0, start - 40) : start])[-4:]
        after = text[end : end + 1]
        digits = sum(c.isdigit() for c in value)
        only_digits = digits == len(value)
        mixed = digits >= len(value) / 4 and len(value) >= 20
        private = looks_private(value, word) if word else only_digits and len(value) <= 19 or mixed
        votes = [
            GOOD if private else BAD,
            GOOD if word or TELLING & {w.lower() for w in before} else NO_OPINION,
            GOOD if before and before[-1] in "\"'=:" or after in ("'", '"') else NO_OPINION if only_digits or word else BAD,
        ]
        shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", "0", value))
        facts = [f"shape {shape[:6]}", f"length {min(len(value) // 4, 12)}", f"digits {4 * digits // len(value)}", f"after {after}"]
        facts += [f"before {w.lower()}" for w in before[-2:]]
        if word:
            facts.append(f"announced {word} {private}")
        features = [xxhash.xxh32_intdigest(f) % BUCKETS for f in facts]
        kind = "phone" if word in PHONES else "account" if word in NUMBERED or only_digits and not word else "secret"
        out.append({"kind": kind, "start": start, "end": end, "votes": votes, "features": features})
    return out


def fit_span_classifier(votes: np.ndarray, counts: np.ndarray, sample: list, rounds: int = 200) -> np.ndarray:
    """Weights of a logistic classifier over hashed features, the last one the constant.

    ``sample`` holds (votes, features) of candidates; their labels are the label model's posteriors.
    """
    # A private string is the model's "good" class; the start takes the majority of the votes.
    posterior, _ = fit_label_model(votes, counts)
    label = {tuple(v): p for v, p in zip(votes.tolist(), posterior, strict=True)}
    target = np.array([label[tuple(v)] for v, _ in sample])
    index = np.array([f + [BUCKETS] for f in (list(f) + [BUCKETS + 1] * (7 - len(f)) for _, f in sample)])
    weights = np.zeros(BUCKETS + 2)
    for _ in range(rounds):
        error = target - 1 / (1 + np.exp(-weights[index].sum(axis=1)))
        step = np.bincount(index.ravel(), np.repeat(error, index.shape[1]), len(weights))
        seen = np.bincount(index.ravel(), minlength=len(weights))
        weights += step / (seen + 1.0) - 1e-4 * weights
        weights[BUCKETS + 1] = 0
    return weights[: BUCKETS + 1]


def personal_data(docs: DataFrame, train_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row: arrays of (start, rank, kind, end).

    ``base`` holds what the fixed patterns define, ``spans`` that and what the classifier adds.
    Both are sorted by start, then by kind as listed in ``KINDS`` (``rank``). Positions count
    characters, the end is exclusive. A NULL text counts as empty. The label model sees all
    candidates; the classifier is fitted on ``train_rows`` of them at most.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    span = "array<struct<start: long, rank: int, kind: string, end: long>>"
    found = "array<struct<kind: string, start: long, end: long, votes: array<int>, features: array<int>>>"

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base, more = [], []
            for text in batch.pop("text"):
                spans = pattern_spans(text or "")
                base.append([{"start": a, "rank": KINDS.index(k), "kind": k, "end": b} for k, a, b in spans])
                more.append(candidates(text or "", spans))
            yield batch.assign(base=base, more=more)

    searched = stored(source.mapInPandas(search, f"doc_id {id_type}, base {span}, more {found}"), "candidates")
    each = searched.select(F.explode("more").alias("found")).select("found.*")
    tally = each.groupBy("votes").count().collect()
    if tally:
        votes, counts = np.array([r["votes"] for r in tally]), np.array([r["count"] for r in tally], float)
        share = int(min(1.0, train_rows / counts.sum()) * 1_000_000)
        sample = each.where(F.pmod(F.xxhash64("start", "end", "features"), F.lit(1_000_000)) < share)
        rows = [(r["votes"], r["features"]) for r in sample.select("votes", "features").limit(2 * train_rows).collect()]
        weights = fit_span_classifier(votes, counts, rows) if rows else np.zeros(BUCKETS + 1)
    else:
        weights = np.zeros(BUCKETS + 1)

    @F.pandas_udf("array<boolean>")
    def private(features: pd.Series) -> pd.Series:
        return features.map(lambda each: [bool(weights[np.asarray(f, int)].sum() + weights[-1] > 0) for f in each])

    ranks = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    decided = searched.withColumn("yes", private(F.transform("more", lambda m: m["features"])))
    added = F.transform(
        F.filter(F.arrays_zip("more", "yes"), lambda m: m["yes"]),
        lambda m: F.struct(
            m["more"]["start"].alias("start"), ranks[m["more"]["kind"]].alias("rank"), m["more"]["kind"].alias("kind"), m["more"]["end"].alias("end")
        ),
    )
    return decided.select("doc_id", F.sort_array("base").alias("base"), F.sort_array(F.concat("base", added)).alias("spans"))
