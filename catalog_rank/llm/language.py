"""Language identification with a small convolutional network over bytes.

The network is trained in numpy on a bounded sample of labelled texts; once
trained, some hundred kilobytes large, it travels with the tasks that
apply it. A text, however long, is cut into windows of fixed length that cover
all of it; their probabilities are multiplied, as those of independent witnesses.
Repeated rows each get their language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_rank.llm.network import ByteNetwork, log_softmax

#: Bytes of a window.
WINDOW = 128
#: Texts that training takes at most, shared evenly among the languages, and the characters of each.
TRAINING_TEXTS = 4000
TRAINING_CHARS = 300
UNKNOWN = "und"


def windows(text: str) -> np.ndarray:
    """The lower-cased text's UTF-8 bytes as rows of ``WINDOW`` bytes; the last one ends with the text."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    if len(data) < WINDOW:
        return np.pad(data, (0, WINDOW - len(data)))[None]
    full = data[: len(data) // WINDOW * WINDOW].reshape(-1, WINDOW)
    return full if len(data) % WINDOW == 0 else np.vstack([full, data[-WINDOW:]])


def train_network(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> ByteNetwork | None:
    """A network trained on at most ``texts`` rows of ``text`` and ``lang``; ``None`` if there are none.

    The sample is drawn by a hash of the texts, copies counting once, and every
    language gives as many of its texts as any other, if it has them. Rows
    without language or letters are passed over.
    """
    usable = labelled.select("text", "lang", F.xxhash64("text").alias("draw"))
    usable = usable.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    distinct = usable.select("lang", "draw").distinct()
    share = max(texts // max(usable.select("lang").distinct().count(), 1), 1)
    drawn = distinct.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
    last = drawn.where(F.col("place") <= share).groupBy("lang").agg(F.max("draw").alias("last"))
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - TRAINING_CHARS, F.lit(1))).cast("int")
    sample = (
        usable.join(F.broadcast(last), "lang")
        .where(F.col("draw") <= F.col("last"))
        .select("lang", "draw", F.substring("text", start + 1, F.lit(TRAINING_CHARS)).alias("text"))
        .dropDuplicates(["lang", "draw"])
        .orderBy("draw", "lang")
        .limit(texts)
        .toPandas()
    )
    if sample.empty:
        return None
    languages = sorted(set(sample["lang"]))
    network = ByteNetwork.untrained(languages)
    rows = [windows(t)[:2] for t in sample["text"]]
    labels = np.repeat([languages.index(lang) for lang in sample["lang"]], [len(r) for r in rows])
    network.train(np.vstack(rows), labels)
    return network


def language(text: Column, network: ByteNetwork | None) -> Column:
    """The text's language and its score from 0 to 1, as a struct of ``lang`` and ``score``.

    A null text, one without a letter, and every text if there is no network,
    is ``und`` with score 0.
    """

    def identify(texts: pa.Array) -> pa.Array:
        tables = network.paired() if network else []
        langs, scores = [], []
        waiting: list[np.ndarray] = []

        def flush() -> None:
            if waiting:
                starts = np.cumsum([0, *(len(w) for w in waiting[:-1])])
                found = network.log_probabilities(np.vstack(waiting), tables)
                together = np.exp(log_softmax(np.add.reduceat(found, starts)))
                langs.extend(network.classes[i] for i in together.argmax(axis=1))
                scores.extend(np.clip(together.max(axis=1), 0, 1).tolist())
                waiting.clear()

        held = 0
        for value in texts:
            text = value.as_py()
            if network is None or text is None or not any(map(str.isalpha, text)):
                flush()
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            waiting.append(windows(text))
            held += len(waiting[-1])
            if held > 4096:
                flush()
                held = 0
        flush()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(identify, "lang string, score double")(text)


def known_language(docs: DataFrame, network: ByteNetwork | None, least_score: float = 0.3) -> DataFrame:
    """The documents, with all their columns, whose language is told with at least ``least_score``."""
    found = language(F.col("text"), network)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= least_score))
