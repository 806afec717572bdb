"""Secret scans: rules for known shapes, and a network for the rest.

The rules find assignments to telling names, access keys and long hexadecimal
runs. Whatever else may be a secret, any long run of key characters, goes to a
small convolutional network together with the text around it. A run longer than
the network's view, such as a path that ends in a key, is shown in overlapping
pieces, and counts as a secret if one of them does.
The network learns from labelled findings: runs that a rule found are secrets,
the others are not. As rules only find secrets of few shapes, each is also shown
with its characters drawn anew from other alphabets of keys, with its
surroundings blanked, so that the run itself must tell, and as a part of another
run, as in a path; words are also shown joined to one another and to numbers, as
in names of files. Half of all findings are kept from training. What the network
says of these, all of them, sets the threshold.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_rank.llm.network import ByteNetwork
from catalog_rank.llm.storage import stored

KINDS = ("assign", "access", "hex", "network")
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGN_NAME = re.compile(r"(?i:passw|secret|token|api_?key)", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Characters of an assigned secret, and of a candidate, at least.
LEAST = 12
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{LEAST},}}={{0,2}}")
DIGIT = re.compile(r"[0-9]")
HIGH = bytes(b | 128 for b in range(256))

#: Characters of a candidate that the network sees at once of the text on either side.
SEEN, AROUND = 40, 12
#: Labelled findings that training takes at most.
TRAINING_FINDINGS = 4000
#: Share of the secrets kept from training that the threshold must let through.
RECALL = 0.95
#: Share of the other findings kept from training that the threshold lies above. The rest may be secrets that no rule knows.
BELOW = 0.995
#: Alphabets of keys.
LETTERS, CAPITALS, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ALPHABETS = [
    LETTERS + CAPITALS + DIGITS,
    LETTERS + CAPITALS + DIGITS + "+/",
    LETTERS + CAPITALS + DIGITS + "-_",
    CAPITALS + DIGITS,
    LETTERS + DIGITS,
    DIGITS + "ABCDEF",
]

PLACE = [("start", pa.int32()), ("end", pa.int32()), ("secret", pa.bool_()), ("kept", pa.bool_())]
FOUND = pa.struct([*PLACE, ("view", pa.binary()), ("digit", pa.bool_())])
JUDGED = pa.struct([*PLACE, ("likely", pa.float64())])
PLACE_FIELDS = "start: int, end: int, secret: boolean, kept: boolean"


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the rules find, sorted; ``kind`` counts in ``KINDS``."""
    spans = []
    if ("=" in text or ":" in text) and ASSIGN_NAME.search(text):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def view(text: str, start: int, end: int) -> bytes:
    """Up to ``SEEN`` characters of a candidate and their surroundings as bytes of one length.

    Surroundings have the high bit set, and other scripts one byte for all.
    """
    before, inside, after = text[max(0, start - AROUND) : start], text[start:end], text[end : end + AROUND]
    before, after = (t.encode("ascii", "replace").translate(HIGH) for t in (before, after))
    return before.rjust(AROUND, b"\0") + inside.encode("ascii").ljust(SEEN, b"\0") + after.ljust(AROUND, b"\0")


def parts(start: int, end: int, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, bool]]:
    """The run cut around the rules' findings: ``(start, end, secret)`` of all parts long enough for a candidate."""
    cut = []
    for a, _, b in spans:
        cut += [(start, a, False), (max(a, start), min(b, end), True)]
        start = b
    return [(a, b, secret) for a, b, secret in [*cut, (start, end, False)] if b - a >= LEAST]


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Views that cover all runs of key characters, each labelled by whether a rule found it.

    Views of one part of a run share its ``start`` and ``end``. Each begins half
    a view after the one before it, and the last one ends with the part. ``kept``
    tells the half of all views that is kept from training.
    """
    apart = []
    for a, kind, b in spans:
        a = max(a, apart[-1][2] if apart else 0)
        if a < b:
            apart.append((a, kind, b))
    found = []
    for m in CANDIDATE.finditer(text):
        within = apart[bisect_right(apart, m.start(), key=lambda s: s[2]) : bisect_left(apart, m.end(), key=lambda s: s[0])]
        for start, end, secret in parts(m.start(), m.end(), within):
            for at in [*range(start, end - SEEN, SEEN // 2), max(start, end - SEEN)]:
                to = min(end, at + SEEN)
                seen = view(text, at, to)
                about = {"secret": secret, "kept": crc32(seen) % 2 == 1, "digit": bool(DIGIT.search(text, at, to))}
                found.append({"start": start, "end": end, "view": seen} | about)
    return found


@dataclass
class SecretModel:
    """The network, and the line that calibrates its answers."""

    network: ByteNetwork
    slope: float
    offset: float

    def probabilities(self, views: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * odds(self.network, views) + self.offset)))


def odds(network: ByteNetwork, views: list[bytes]) -> np.ndarray:
    logs = network.log_probabilities(np.frombuffer(b"".join(views), np.uint8).reshape(len(views), -1), network.paired())
    return np.clip(logs[:, 1] - logs[:, 0], -30, 30)


def calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits answers ``x`` to outcomes ``y``, by gradient steps."""
    slope, offset = 1.0, 0.0
    spread = max(float(np.abs(x).max()), 1.0)
    for _ in range(500):
        error = 1 / (1 + np.exp(-(slope * x + offset))) - y
        slope, offset = slope - float((error * x).mean()) / spread, offset - float(error.mean())
    return max(slope, 1e-3), offset


def _filled(rows: np.ndarray, runs: list[bytes]) -> np.ndarray:
    """The views with other runs in the place of theirs."""
    rows = rows.copy()
    for row, run in zip(rows[:, AROUND:-AROUND], runs, strict=True):
        row[:] = np.frombuffer(run[:SEEN].ljust(SEEN, b"\0"), np.uint8)
    return rows


def _runs(rows: np.ndarray) -> list[bytes]:
    return [row.tobytes().rstrip(b"\0") for row in rows[:, AROUND:-AROUND]]


def other_keys(secrets: np.ndarray, others: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Keys of all alphabets and usual lengths, where secrets stand and where other runs do."""
    places = np.vstack([secrets, others])
    lengths = rng.integers(LEAST + 4, SEEN + 1, len(places))
    return _filled(places, ["".join(rng.choice(list(ALPHABETS[i % len(ALPHABETS)]), n)).encode() for i, n in enumerate(lengths)])


def inside_others(secrets: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Other runs with a secret in the place of their end or, in turn, their beginning."""
    rows = others[np.arange(len(secrets)) % len(others)]
    mixed = []
    for i, (secret, other) in enumerate(zip(_runs(secrets), _runs(rows), strict=True)):
        secret = secret[: SEEN * 3 // 4]
        more = (other * SEEN)[: SEEN - len(secret)]
        mixed.append(secret + more if i % 2 else more + secret)
    return _filled(rows, mixed)


def named_things(others: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Other runs joined by separators to one another and to short numbers, and numbers by themselves."""
    runs = _runs(others)
    joined = []
    for i, run in enumerate(runs):
        number = str(rng.integers(0, 10 ** int(rng.integers(1, 9)))).encode()
        mark = b"-_/"[i % 3 : i % 3 + 1]
        parts = [run[: rng.integers(3, 15)], number, runs[rng.integers(len(runs))][: rng.integers(3, 15)]]
        if i % 4 == 0:
            parts = [number.zfill(4), str(rng.integers(10**11, 10**12)).encode()]
        rng.shuffle(parts)
        joined.append(mark.join(parts).ljust(LEAST, b"0"))
    return _filled(others, joined)


def shouted(others: np.ndarray) -> np.ndarray:
    """The views in capitals."""
    letters = ((others & 127) >= ord("a")) & ((others & 127) <= ord("z"))
    return others - np.uint8(32) * letters


def train_model(found: DataFrame, findings: int = TRAINING_FINDINGS) -> SecretModel | None:
    """A model from rows of ``view`` and ``secret``; ``None`` if either outcome is too rare to learn.

    Takes at most ``findings`` distinct views, drawn by their hash, half of
    each outcome. Those that are no secrets come half from views with a digit,
    which long words would crowd out, and half from the rest. Runs with digits
    may be secrets that no rule knows: they are shown last, without those that
    the network takes for secrets by then. A quarter of what is shown first is
    held out to calibrate the network.
    """
    distinct = found.select("view", "digit", "secret").distinct()

    def drawn(which: Column, most: int) -> np.ndarray:
        views = distinct.where(which).orderBy(F.xxhash64("view"), "view").limit(most).toPandas()["view"]
        return np.frombuffer(b"".join(map(bytes, views)), np.uint8).reshape(len(views), SEEN + 2 * AROUND)

    others, with_digits = (drawn(~F.col("secret") & (F.col("digit") == digit), findings // 4) for digit in (False, True))
    secrets = drawn(F.col("secret"), findings // 2)
    if min(len(others) + len(with_digits), len(secrets)) < 20:
        return None
    others = others if len(others) else with_digits
    rng = np.random.default_rng(0)
    keys = other_keys(secrets, others, rng)
    alone = np.vstack([secrets, keys])
    alone[:, :AROUND] = alone[:, -AROUND:] = 128 | ord(" ")
    names = np.vstack([named_things(others, rng), named_things(others, rng)])
    plain = [others, shouted(others), names, shouted(names[::2])]
    shown = [*plain, secrets, keys, alone, inside_others(np.vstack([secrets, keys]), others)]
    x = np.vstack(shown)
    y = np.repeat([0] * len(plain) + [1] * (len(shown) - len(plain)), [len(part) for part in shown])
    held = np.concatenate([np.arange(len(part)) // 2 % 4 == 0 for part in shown])
    network = ByteNetwork.untrained(["other", "secret"])
    network.train(x[~held], y[~held])
    if len(with_digits):
        ordinary = with_digits[odds(network, [row.tobytes() for row in with_digits]) < 0]
        network.train(np.vstack([x[~held], ordinary]), np.r_[y[~held], np.zeros(len(ordinary), int)], epochs=2)
    return SecretModel(network, *calibrated(odds(network, [row.tobytes() for row in x[held]]), y[held]))


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan(texts: Column) -> Column:
    """What the rules find in each text, and the candidates for the network."""

    def of_texts(texts: pa.Array) -> pa.Array:
        counts, rules, others = [], [], []
        for value in texts:
            text = value.as_py() or ""
            spans = rule_spans(text)
            counts.append([sum(k == kind for _, k, _ in spans) for kind in range(3)])
            rules.append(_joined(spans))
            others.append(candidates(text, spans))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.list_(pa.int64())), pa.array(rules, pa.string()), pa.array(others, pa.list_(FOUND))],
            ["counts", "rules", "candidates"],
        )

    fields = f"counts array<bigint>, rules string, candidates array<struct<{PLACE_FIELDS}, view: binary, digit: boolean>>"
    return F.arrow_udf(of_texts, fields)(texts)


def judged(found: Column, model: SecretModel | None) -> Column:
    """The candidates with ``likely``, the model's probability of a secret, in place of their views."""

    def of_rows(found: pa.Array) -> pa.Array:
        rows = found.to_pylist()
        views = [c["view"] for row in rows for c in row]
        likely = iter(model.probabilities(views).tolist() if model and views else [0.0] * len(views))
        for row in rows:
            for candidate in row:
                candidate["likely"] = next(likely)
        return pa.array(rows, pa.list_(JUDGED))

    return F.arrow_udf(of_rows, f"array<struct<{PLACE_FIELDS}, likely: double>>")(found)


def threshold(judged: DataFrame) -> float:
    """The least probability of a secret, from all findings that training hasn't seen.

    It lies above the share ``BELOW`` of what no rule calls a secret, unless
    that would leave less than ``RECALL`` of the secrets above it.
    """
    other, secret = (F.when(F.col("secret") == outcome, F.col("likely")) for outcome in (False, True))
    ends = (F.percentile_approx(other, BELOW, 10_000), F.percentile_approx(secret, 1 - RECALL, 10_000))
    above, recalled = judged.where("kept").agg(*ends).first()
    return min(max(0.5, (above or 0.0) + 1e-6), 1.0 if recalled is None else recalled)


def with_network(rules: Column, found: Column, least: float) -> Column:
    """The rules' spans and, apart from these, the candidates of probability ``least`` or more."""

    def of_rows(rules: pa.Array, found: pa.Array) -> pa.Array:
        spans = []
        for rule, row in zip(rules.to_pylist(), found.to_pylist(), strict=True):
            known = [(int(a), KINDS.index(kind), int(b)) for kind, a, b in (s.split(":") for s in rule.split(",") if s)]
            added = {(c["start"], 3, c["end"]) for c in row}
            spans.append(_joined(known + [n for n in added if not any(a < n[2] and b > n[0] for a, _, b in known)]))
        return pa.array(spans, pa.string())

    likely = F.filter(found, lambda c: c["likely"] >= least)
    return F.when(F.size(likely) == 0, rules).otherwise(F.arrow_udf(of_rows, "string")(rules, likely))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every text.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, the number of findings of
    each rule (``n_assign``, ``n_access``, ``n_hex``), ``rule_spans`` and
    ``spans``. Both list findings as ``kind:start:end``, in code points with the
    end excluded, sorted by start and kind and joined by commas; ``spans`` adds
    those of the network. Null and empty texts have no findings. Repeated rows
    come back repeated. With too few labelled findings only the rules speak.
    """
    found = stored(docs.select("doc_id", scan(F.col("text")).alias("found")).select("doc_id", "found.*"), "secret-findings")
    model = train_model(found.select(F.inline("candidates")).where(~F.col("kept")))
    seen = stored(found.select("doc_id", "counts", "rules", judged(F.col("candidates"), model).alias("judged")), "secret-views")
    least = threshold(seen.select(F.inline("judged"))) if model else 2.0
    return seen.select(
        "doc_id",
        *(F.get("counts", F.lit(i)).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])),
        F.col("rules").alias("rule_spans"),
        with_network(F.col("rules"), F.col("judged"), least).alias("spans"),
    )
