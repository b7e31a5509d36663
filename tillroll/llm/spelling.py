"""Groups the spellings of a word: rare words one edit away from a much more frequent one.

Two words that differ by one letter share their first half or their last half, so
each word is filed under both. Every file is a sorted list, forwards or backwards.
The search walks it by prefix: the rows of the edit matrix for a prefix are worked
out once for all words that share it, and a range of words is skipped as soon as
its shared prefix is more than one edit away.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.dealing import deal_groups
from tillroll.llm.tables import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Shorter words have too many neighbours that are words of their own; rarer ones are mostly noise.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: How many times more frequent a word must be to count as the usual form of another.
RATIO = 5
#: Words compared in one task, and words looked up at once.
TASK_WORDS = 40_000
SLICE_WORDS = 5_000


def letter_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and run for every maximal run of letters in every whole text, with A-Z lower-cased.

    Letters are A-Z, a-z and U+00C0 to U+00FF. A null or empty text has no runs;
    null and repeated ids are kept.
    """
    found = docs.select(
        F.col(id_column).alias("doc_id"), F.explode(F.regexp_extract_all(text_column, F.lit(LETTERS), F.lit(0))).alias("run")
    )
    return found.select("doc_id", _lower_ascii(F.col("run")).alias("run"))


def _lower_ascii(word: Column) -> Column:
    plain = F.length(word) == F.octet_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))


def spelling_variants(runs: DataFrame, column: str = "run") -> DataFrame:
    """The usual form of every word, from one row per occurrence.

    Words have at least LEAST_LETTERS letters and occur at least LEAST_COUNT times.
    Returns word, form, root, n, n_near and form_n. n_near counts the words that
    are one inserted, deleted or replaced letter away. form is the most frequent of
    them (on a tie, the first in code-point order) if it occurs at least RATIO times
    as often, with form_n occurrences; else both are null. root follows forms to the
    last one; a word without a form is its own root. Null runs, and runs with
    other characters than the letters of letter_runs, count for nothing.
    """
    counted = runs.groupBy(F.col(column).alias("word")).agg(F.count("*").alias("n"))
    words = stored(counted.where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT) & F.col("word").rlike(f"^{LETTERS}$")), "words")
    around = _neighbours(words).withColumnRenamed("word", "_word")
    best = F.when(F.col("best.n") >= RATIO * F.col("n"), F.col("best"))
    found = words.join(around, F.col("word") == F.col("_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), best["word"].alias("form"), best["n"].alias("form_n")
    )
    found = stored(found, "forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _neighbours(words: DataFrame) -> DataFrame:
    """word, n_near, and best: the most frequent word one edit away; words without any have no row."""
    size = F.length("word")
    filed = []
    for backwards in (False, True):
        for shorter in (size, size - 1):  # letters of the shorter word of a pair
            half = F.floor(shorter / 2)
            key = F.right("word", shorter - half) if backwards else F.left("word", half)
            name = F.concat_ws(" ", F.lit(int(backwards)), shorter, key)
            filed.append(F.struct(F.lit(backwards).alias("backwards"), shorter.alias("shorter"), name.alias("file")))
    rows = words.select("word", "n", F.inline(F.array(*filed))).where(F.col("shorter") >= LEAST_LETTERS)
    dealt = deal_groups(rows.withColumn("weight", F.lit(1)), "file", "word", "weight", TASK_WORDS)
    partial = dealt.groupBy("task").applyInArrow(_search, "word string, n_near long, near_n long, near string")
    # The largest count first, then the smallest word.
    order = F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))
    return partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(order).alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.n")).alias("n"), "best.word").alias("best")
    )


def _search(table: pa.Table) -> pa.Table:
    """For the words of one task: how many found here are one edit away, and the most frequent of them."""
    words = np.array([word.encode("latin-1") for word in table["word"].to_pylist()], object)
    counts, blocks, home = (table[name].to_numpy() for name in ("n", "block", "home"))
    backwards, shorter = table["backwards"].to_numpy(), table["shorter"].to_numpy()
    out: list[pa.Table] = []
    for way, size in sorted(set(zip(backwards.tolist(), shorter.tolist(), strict=True))):
        rows = np.flatnonzero((backwards == way) & (shorter == size))
        letters = _letters(words[rows], size + 1)
        turned = _letters([word[::-1] for word in words[rows]], size + 1) if way else letters
        order = np.argsort(_as_bytes(turned), kind="stable")
        rows, letters = rows[order], letters[order]
        half = size // 2
        a, b = one_edit_pairs(turned[order], size - half if way else half)
        # Blocks of a large file meet in several tasks: pairs within a block count in one of them.
        counts_here = (blocks[rows[a]] != blocks[rows[b]]) | home[rows[a]]
        if way:  # pairs that share their first half too were found forwards
            counts_here &= (letters[a, :half] != letters[b, :half]).any(axis=1)
        a, b = a[counts_here], b[counts_here]
        longer = letters[b, size] != 0  # only the shorter word of a pair looks for the other one
        a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
        by_word = np.argsort(np.argsort(_as_bytes(letters), kind="stable"), kind="stable")
        sequence = np.lexsort((by_word[b], -counts[rows[b]], a))
        found, first, n_near = np.unique(a[sequence], return_index=True, return_counts=True)
        near = rows[b[sequence][first]]
        out.append(
            pa.table(
                {
                    "word": table["word"].take(pa.array(rows[found])),
                    "n_near": n_near.astype(np.int64),
                    "near_n": counts[near],
                    "near": table["word"].take(pa.array(near)),
                }
            )
        )
    return pa.concat_tables(out)


def _letters(words, width: int) -> np.ndarray:
    """One row per word, padded with zeros."""
    return np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(-1, width)


def _as_bytes(letters: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(letters).view(f"S{letters.shape[1]}").ravel()


def one_edit_pairs(letters: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows one edit apart whose first `shared` letters are equal, for a sorted list of different words.

    All words are as long as the rows are wide, or one letter shorter and padded
    with a zero. The first of a pair is one of the shorter words, the second any.
    """
    differ = letters[1:] != letters[:-1]
    common = np.concatenate([[0], differ.argmax(axis=1)])  # letters shared with the word before
    queries = np.flatnonzero(letters[:, -1] == 0)
    found = [_look_up(letters, common, queries[k : k + SLICE_WORDS], shared) for k in range(0, len(queries), SLICE_WORDS)]
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate([none, *part]) for part in zip(*found, strict=True)) if found else (none, none)


def _look_up(letters: np.ndarray, common: np.ndarray, query: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    n, size = len(letters), letters.shape[1] - 1
    starts = np.flatnonzero(common < shared)  # where the ranges of words with an equal prefix begin
    at = np.searchsorted(starts, query, side="right") - 1
    # The band of the edit matrix: the prefix against as many letters of the query, and against one letter fewer.
    even, ahead = np.zeros(len(query), np.int8), np.ones(len(query), np.int8)
    for depth in range(shared, size + 1):
        if depth == size:
            ends = (letters[starts[at], size] == 0) & (even == 1)
            equal_size = query[ends], starts[at[ends]]
        further = np.flatnonzero((common <= depth) & (letters[:, depth] != 0))
        bounds = np.searchsorted(further, np.append(starts, n))
        n_ranges = bounds[at + 1] - bounds[at]
        of = np.repeat(np.arange(len(query)), n_ranges)
        at = np.arange(len(of)) - np.repeat(np.cumsum(n_ranges) - n_ranges, n_ranges) + bounds[at][of]
        starts, query = further, query[of]
        letter = letters[starts[at], depth]
        ahead = np.minimum(ahead[of] + (letters[query, depth - 1] != letter), even[of] + 1)
        even = even[of] + (letters[query, depth] != letter)
        near = np.minimum(even, ahead) <= 1
        query, at, even, ahead = query[near], at[near], even[near], ahead[near]
    longer = ahead == 1
    return np.concatenate([equal_size[0], query[longer]]), np.concatenate([equal_size[1], starts[at[longer]]])


def _roots(forms: DataFrame) -> DataFrame:
    """word and the last word that forms lead to, for (word, root) with the next form as root.

    Every round doubles the steps taken. Forms grow in number of occurrences, so there is no circle.
    """
    while True:
        onward = forms.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        ahead = forms.join(onward, F.col("root") == F.col("_at"), "left")
        if ahead.where("_next is not null").isEmpty():
            return forms
        forms = stored(ahead.select("word", F.coalesce("_next", "root").alias("root")), "roots")
