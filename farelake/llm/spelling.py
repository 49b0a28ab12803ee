"""Groups spelling variants: words that differ by one letter from a far commoner one.

One edit changes a word's length by at most one, its number of letters from any set by at
most one, and all its letter counts by at most two in squared distance.  So words go into
blocks by length and by their letters from two sets, and only blocks next to one another
meet.  A pair of blocks is one task of bounded size: the matrix product of the two blocks'
letter counts gives all squared distances at once.  Only pairs of words at two or less are
compared letter by letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.line_dedup import ascii_lower
from farelake.llm.storage import run_folder, stored

# Words of a block, and its letters, which bound a block of very long words.
BLOCK_WORDS = 4_096
BLOCK_LETTERS = 1 << 20
COUNTS = 32
ROWS = 128
# Pairs of blocks in one task, about; their rows are few, but their work isn't.
TASK_PAIRS = 40
# Two halves of the alphabet that cut one another in half.
SETS = {"odd": "acegikmoqsuwy", "early": "abcdefghijklm"}
# How an edit can change length, odd and early letters, each pair of blocks taken once.
STEPS = [(0, 0, 0), (0, 0, 1), (0, 1, -1), (0, 1, 0), (0, 1, 1), (1, 0, 0), (1, 0, 1), (1, 1, 0), (1, 1, 1)]


def word_counts(docs: DataFrame, word: Column, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts.

    A run is a maximal run of Latin letters with A-Z in lower case; accented letters stay
    as they are.  ``word`` gives the word that a run stands for, from the columns
    ``doc_id`` and ``run``, and is no longer than the run.
    """
    runs = docs.select("doc_id", F.explode(F.split(ascii_lower(F.col("text")), "[^a-zÀ-ÿ]+")).alias("run"))
    return (runs.where(F.char_length("run") >= least_length).select(word.alias("word"))
            .where(F.char_length("word") >= least_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def _letters(words: pa.Array) -> np.ndarray:
    """Code points of words of one length, a row each."""
    text = "".join(words.to_pylist())
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in a word; accented letters share six places."""
    at = np.where(letters < 128, letters - 97, 26 + letters % 6)
    flat = np.arange(len(letters))[:, None] * COUNTS + at
    return np.bincount(flat.ravel(), minlength=len(letters) * COUNTS).reshape(-1, COUNTS).astype(np.float32)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words of each row differ by one replaced letter, or one more in ``b``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    ahead = np.cumprod(a == b[:, :-1], 1).sum(1)
    behind = np.cumprod((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return ahead + behind >= a.shape[1]


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b``, letters of equally long words each, that are one edit apart."""
    x, y = _counts(a), _counts(b)
    ones = lambda z: np.ones((len(z), 1), np.float32)
    square = lambda z: (z ** 2).sum(1, keepdims=True)
    # One product gives |x|^2 + |y|^2 - 2xy for all pairs.
    x, y = np.hstack((x, square(x), ones(x))), np.hstack((-2 * y, ones(y), square(y))).T.copy()
    found = []
    for i in range(0, len(a), ROWS):
        left, right = np.divmod(np.flatnonzero(x[i:i + ROWS] @ y <= 2.5), len(b))
        step = BLOCK_LETTERS // a.shape[1] + 1
        for k in range(0, len(left), step):
            p, q = left[k:k + step] + i, right[k:k + step]
            close = one_edit(a[p], b[q])
            found.append((p[close], q[close]))
    return tuple(np.concatenate([f[side] for f in found]) if found else np.zeros(0, int) for side in (0, 1))


def block_pairs(blocks: DataFrame) -> DataFrame:
    """``one`` and ``two``: every pair of blocks whose words may be near, once each."""
    steps = F.explode(F.array(*[F.array(*map(F.lit, step)) for step in STEPS]))
    block = F.struct("length", *SETS, "block")
    ahead = F.struct(*[(F.col(c) + F.col("step")[i]).alias(c) for i, c in enumerate(("length", *SETS))])
    first = blocks.select("*", block.alias("one"), steps.alias("step")).select("one", "step", ahead.alias("at"))
    second = blocks.select(F.struct("length", *SETS).alias("at"), block.alias("two"))
    once = (F.array_max(F.transform("step", F.abs)) > 0) | (F.col("one.block") <= F.col("two.block"))
    return first.join(second, "at").where(once).select("one", "two", (F.col("one") == F.col("two")).alias("alone"))


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words one edit apart, in both directions.

    ``words`` has distinct values of ``word`` with their ``n``.
    """
    among = {c: (F.char_length("word") - F.char_length(F.translate("word", letters, ""))).alias(c)
             for c, letters in SETS.items()}
    words = words.select("word", "n", F.char_length("word").alias("length"), *among.values())
    room = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(BLOCK_LETTERS / F.col("length"))))
    sizes = words.groupBy("length", *SETS).agg(F.count(F.lit(1)).alias("n")).select(
        "length", *SETS, F.ceil(F.col("n") / room).cast("int").alias("blocks"))
    numbered = sizes.select("length", *SETS, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = stored(block_pairs(numbered).withColumn("pair", F.monotonically_increasing_id()), folder, "pairs")
    block = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int").alias("block")
    placed = words.join(sizes, ["length", *SETS]).select(F.struct("length", *SETS, block).alias("at"), "word", "n")

    def sent(side: str) -> DataFrame:
        return placed.join(pairs.withColumnRenamed(side, "at"), "at").select(
            "pair", "alone", F.lit(side == "two").alias("second"), "word", "n")

    def compared(table: pa.Table) -> pa.Table:
        alone, second = table.column("alone")[0].as_py(), table.column("second").to_numpy()
        parts = [table, table] if alone else [table.filter(pa.array(second == side)) for side in (False, True)]
        if not all(len(p) for p in parts):
            return empty
        left, right = near_pairs(*(_letters(p.column("word").combine_chunks()) for p in parts))
        if alone:
            left, right = left[left < right], right[left < right]
        one, two = (p.take(pa.array(at)) for p, at in zip(parts, (left, right)))
        both = lambda x, y, c: pa.chunked_array([*x.column(c).chunks, *y.column(c).chunks], table.column(c).type)
        return pa.table({"word": both(one, two, "word"), "near": both(two, one, "word"), "near_n": both(two, one, "n")})

    empty = pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()),
                      "near_n": pa.array([], pa.int64())})
    sides = sent("one").union(sent("two").where("NOT alone"))
    tasks = pairs.count() // TASK_PAIRS + 1
    return sides.repartition(tasks, "pair").groupBy("pair").applyInArrow(compared, "word string, near string, near_n long")


def with_roots(forms: DataFrame, folder: str) -> DataFrame:
    """``forms`` with ``root``, the last word that following ``form`` from ``word`` leads to.

    Each round doubles the steps taken, and a form is always commoner than its word, so a
    few rounds reach the end.
    """
    at = stored(forms.select("word", F.col("form").alias("to")).where("to IS NOT NULL"), folder, "roots-0")
    turn, moving = 0, True
    while moving:
        turn += 1
        further = at.select(F.col("word").alias("to"), F.col("to").alias("_next"))
        joined = stored(at.join(further, "to", "left").select(
            "word", F.coalesce("_next", "to").alias("to"), F.col("_next").isNotNull().alias("_moved")),
            folder, f"roots-{turn}")
        moving = not joined.where("_moved").isEmpty()
        at = joined.drop("_moved")
    return forms.join(at, "word", "left").withColumn("root", F.coalesce("to", "word")).drop("to")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Each word with the commoner spelling that it is a variant of.

    ``words`` has distinct values of ``word`` (lower-case Latin letters) with their ``n``.
    Words are near if they differ by one inserted, deleted or replaced letter.  ``form``
    is a word's commonest near word (ties: the smallest), if it is at least ``times`` as
    common, else null.  ``root`` is the last word on the way from form to form, the word
    itself if it has none.  Also returned are ``n``, ``n_near`` (near words) and ``form_n``
    (the form's ``n``, or null).  An empty table gives an empty result.
    """
    folder = run_folder(words.sparkSession, "spelling")
    words = stored(words.select("word", "n"), folder, "words")
    best = (near_words(words, folder).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    common = -F.col("best.less") >= times * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), folder, "forms")
    return with_roots(forms, folder).select("word", "form", "root", "n", "n_near", "form_n")
