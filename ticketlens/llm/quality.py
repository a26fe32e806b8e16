"""Quality rules for documents: word and repetition rules within a text, and
the frequency of lines across the documents of a host.

Lines that many documents of a host carry (navigation, notices, slogans) say
nothing about a document. They are removed from all documents but one, and a
document that consists of little else is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm import words as w
from ticketlens.llm.exchange import schema_of
from ticketlens.sources.sinks import stored

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: A line is common when at least this many documents of a host that differ in
#: their text have it, however many documents the host has.
MIN_LINE_DOCS = 20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
# Lines are compared without regard to ASCII case, digits and spacing.
_FOLD = w.LOWER_ASCII.copy()
_FOLD[48:58] = 48

def _line_bounds(words: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """Byte bounds of all lines with a word, in order; lines end at ``\\n``."""
    cuts = np.unique(np.concatenate([words.bounds, np.flatnonzero(words.data == 10) + 1]))
    starts, ends = cuts[:-1], cuts[1:]
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    return starts[full], ends[full]


def _folded_lines(words: w.Words, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each line's folded words, and its number of words."""
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    return w.Rolling(words.hashes(_FOLD)).hashes(first, last).view(np.int64), last - first


def _repeated_words(words: w.Words) -> np.ndarray:
    """Which words lie in windows that their text repeats."""
    text = words.text_of_word()
    starts, hashes = words.windows(words.hashes(), REPEAT_WINDOW)
    # Equal windows count only within one text.
    _, inverse, counts = np.unique(hashes ^ w.mix(text[starts] + 1), return_inverse=True, return_counts=True)
    return w.covered(starts[counts[inverse] > 1], REPEAT_WINDOW, len(text))


def _fails(n_words, n_repeat_words):
    """The base rules, for columns and arrays alike."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, words in w.slices(batch.column("text")):
            n = high - low
            starts, ends = _line_bounds(words)
            text = np.searchsorted(words.bounds, starts, side="right") - 1
            ended = words.data[ends - 1] == 10  # the last line of a text may have no line break
            exact = w.Rolling(w.BYTE_VALUES[words.data]).hashes(starts, ends - ended)
            # Equal lines count only within one text.
            repeat_line = np.ones(len(exact), bool)
            repeat_line[np.unique(exact ^ w.mix(text + 1), return_index=True)[1]] = False

            lines, line_words = _folded_lines(words, starts, ends)
            order = np.lexsort((lines, text))
            lines, of = lines[order], text[order]
            heads = np.flatnonzero((np.diff(lines, prepend=0) != 0) | (np.diff(of, prepend=-1) != 0))
            sums = np.add.reduceat(line_words[order], heads) if len(heads) else line_words
            listed = pa.StructArray.from_arrays([pa.array(lines[heads]), pa.array(sums.astype(np.int64))], names=["line", "words"])
            offsets = np.searchsorted(of[heads], np.arange(n + 1)).astype(np.int32)

            characters = ((words.data & 0xC0) != 0x80) & ~w.SEPARATOR[words.data]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).slice(low, n) for c in _TEXT_KEY),
                    pa.array(words.counts),
                    pa.array(w.per_text(characters, words.bounds)),
                    pa.array(w.per_text(_SYMBOL[words.data], words.bounds)),
                    pa.array(np.bincount(text[repeat_line], minlength=n)),
                    pa.array(w.per_text(_repeated_words(words), words.offsets)),
                    pa.ListArray.from_arrays(pa.array(offsets), listed),
                ],
                names=[*_TEXT_KEY, *_COUNTS, "lines"],
            )


#: Which text of which host. Two hashes of different kinds make mix-ups of texts unlikely at any size.
_TEXT_KEY = ["host", "text_hash", "text_check"]


def _text_key(text: Column, host: Column) -> list[Column]:
    text = F.coalesce(text.cast("string"), F.lit(""))
    return [host.cast("string").alias("host"), F.xxhash64(text).alias("text_hash"), F.crc32(text).alias("text_check")]


def judge_texts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict of every distinct text of a host, and the hashes
    ``common`` of its lines that many texts of the host have.

    Texts count once, so that copies don't make their lines look like
    boilerplate. A common line stays in the first text, by hash, that has it
    and passes the base rules: near copies share all their lines, and one of
    them must keep these. Only hashes and counts are shuffled, no texts. The
    table is written to the shared folder."""
    rows = docs.select(*_text_key(docs["text"], docs[host]), docs["text"].cast("string").alias("text"))
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    found = rows.mapInArrow(
        _measure, f"host string, text_hash long, text_check long, {counts}, lines array<struct<line: long, words: long>>"
    )
    failed = _fails(F.col("n_words"), F.col("n_repeat_words"))
    texts = stored(
        found.groupBy(*_TEXT_KEY).agg(*(F.first(c).alias(c) for c in [*_COUNTS, "lines"])).withColumn("base_failed", failed),
        "measured-texts",
    )
    lines = texts.select(*_TEXT_KEY, "base_failed", F.inline("lines"))
    common = stored(
        lines.groupBy(F.col("host").alias("of"), F.col("line").alias("common_line"))
        .agg(F.count(F.lit(1)).alias("with_line"), F.min(F.when(~F.col("base_failed"), F.col("text_hash"))).alias("stays_in"))
        .where(F.col("with_line") >= MIN_LINE_DOCS),
        "common-lines",
    )
    same = F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("common_line"))
    removed = stored(
        lines.join(common, same)
        .where(~F.col("text_hash").eqNullSafe(F.col("stays_in")))
        .groupBy(*_TEXT_KEY)
        .agg(F.collect_list("line").alias("common"), F.sum("words").alias("n_common_words")),
        "removed-lines",
    )
    judged = _join_texts(texts.drop("lines"), removed, "left").withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
    enough = F.col("n_words") - F.col("n_common_words") >= MIN_WORDS
    return stored(judged.withColumn("kept", ~F.col("base_failed") & enough), "judged-texts")


def _join_texts(rows: DataFrame, texts: DataFrame, how: str) -> DataFrame:
    """Join by text and host; a NULL host is a host like others."""
    other = texts.withColumnsRenamed({c: f"of_{c}" for c in _TEXT_KEY})
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in _TEXT_KEY]
    return rows.join(other, same, how).drop(*(f"of_{c}" for c in _TEXT_KEY))


def _remove_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        common = batch.column("common")
        for low, high, words in w.slices(batch.column("text")):
            starts, ends = _line_bounds(words)
            lines, _ = _folded_lines(words, starts, ends)
            offsets = np.searchsorted(starts, words.bounds)
            dropped = np.zeros(len(lines), bool)
            for i in range(high - low):
                if (listed := common[low + i]).is_valid and offsets[i + 1] > offsets[i]:
                    mine = slice(offsets[i], offsets[i + 1])
                    dropped[mine] = np.isin(lines[mine], listed.values.to_numpy())
            rest = _without(words, starts[dropped], ends[dropped])
            yield pa.RecordBatch.from_arrays([batch.column("judged").slice(low, high - low), rest], names=["judged", "rest"])


def _without(words: w.Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts without the given stretches of bytes."""
    steps = np.zeros(len(words.data) + 1, np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    stay = np.cumsum(steps[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(w.per_text(stay, words.bounds))]).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(words.data[stay]))
    )


def judge_documents(docs: DataFrame, host: str = "source", with_text: bool = True, only_kept: bool = False) -> DataFrame:
    """Every document as the struct ``doc``, with its measures and verdict.

    ``base_failed``: fewer than 20 words, or more than 30% of the words in
    8-word windows that the text repeats. ``n_common_words``: words in lines
    that are removed because many documents of the host have them; ``rest`` is
    the text without these lines, left out together with the text unless
    ``with_text``. ``kept`` is false for documents that fail the base rules and
    for depleted ones, whose other lines hold fewer than 20 words;
    ``only_kept`` leaves these out. NULL and empty texts have no words and
    fail; documents with a NULL host form a host of their own; repeated rows
    are judged alike; columns other than ``text`` and the host may have any
    names."""
    judged = judge_texts(docs, host)
    verdict = [*_COUNTS, "n_common_words", "base_failed", "kept"]
    rows = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns if with_text or c != "text")).alias("doc"), *_text_key(docs["text"], docs[host])
    )
    joined = _join_texts(rows, judged.where("kept") if only_kept else judged, "inner")
    if not with_text:
        return joined.select("doc", *verdict)
    parts = joined.select(F.struct("doc", *verdict).alias("judged"), F.col("doc.text").cast("string").alias("text"), "common")
    return parts.mapInArrow(_remove_lines, schema_of(parts, "judged", "rest string")).select("judged.*", "rest")


def apply_quality_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, without the lines that are common on their
    host. Columns as in ``docs``; ``n_chars``, if there, is counted anew."""
    judged = judge_documents(docs, host, only_kept=True)
    anew = {"text": F.col("rest"), "n_chars": F.length("rest").cast("long")}
    return judged.select(*(anew.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
