"""Token-sort keys and the LCS similarity score.

score(a, b) = 2 * L / (len(a) + len(b)), L being the length of the longest
common subsequence of the two keys, lengths in code points.  A threshold
t = num/den is tested in integers: 2 * L * den >= num * (len(a) + len(b)).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

from linkloom.functions.text import WS


def token_sort_key(name: Column) -> Column:
    """Lower-case, split on Unicode white space, sort tokens by code point, join with one space."""
    # Lower-casing would write a capital sigma at a word's end in another way than elsewhere.
    tokens = F.split(F.lower(F.translate(name, "Σ", "σ")), r"(?U)" + WS + "+")
    return F.array_join(F.array_sort(F.filter(tokens, lambda t: t != "")), " ")


def threshold_fraction(threshold: float) -> tuple[int, int]:
    """The threshold as an exact fraction (num, den), read from its decimal text."""
    f = Fraction(str(threshold)).limit_denominator(1_000_000)
    return f.numerator, f.denominator


def _make_lcs_length():
    # Built inside a function so that Spark ships the code itself to the
    # Python workers, which need not have this package installed.
    def lcs_length(a: str, b: str) -> int:
        """Length of the longest common subsequence, bit-parallel over the longer string."""
        if len(a) < len(b):
            a, b = b, a
        if not b:
            return 0
        masks: dict[str, int] = {}
        for i, ch in enumerate(a):
            masks[ch] = masks.get(ch, 0) | (1 << i)
        full = (1 << len(a)) - 1
        v = full
        for ch in b:
            m = masks.get(ch)
            if m:
                u = v & m
                v = ((v + u) | (v - u)) & full
        return len(a) - v.bit_count()

    return lcs_length


lcs_length = _make_lcs_length()


def _make_lcs_udf():
    lcs = lcs_length

    def lcs_batch(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([lcs(x, y) for x, y in zip(a, b)], dtype="int32")

    return pandas_udf(lcs_batch, IntegerType())


# Vectorised entry point: LCS length of each pair, Arrow-batched.
lcs_udf = _make_lcs_udf()


def lcs_score(lcs: Column, la: Column, lb: Column) -> Column:
    """The unrounded similarity as a double."""
    return (F.lit(2.0) * lcs) / (la + lb)


def passes(lcs: Column, la: Column, lb: Column, num: int, den: int) -> Column:
    """Exact threshold test in integers."""
    return F.lit(2 * den) * lcs >= F.lit(num) * (la + lb)


def compatible_lengths(la: Column, lb: Column, num: int, den: int) -> Column:
    """L <= min(la, lb), so a pair can reach the threshold only if 2*min*den >= num*(la+lb)."""
    return F.lit(2 * den) * F.least(la, lb) >= F.lit(num) * (la + lb)


def indel_budget(la: Column, lb: Column, num: int, den: int) -> Column:
    """Largest indel distance la + lb - 2L that still reaches the threshold."""
    return F.floor(F.lit(den - num) * (la + lb) / F.lit(den)).cast("int")


def required_overlap(la: Column, lb: Column, num: int, den: int) -> Column:
    """Smallest common subsequence with which keys of these lengths reach the threshold."""
    return F.ceil(F.lit(num) * (la + lb) / F.lit(2 * den)).cast("int")


def piece_hasher(num: int, den: int, longest: int) -> Callable[[pa.Array], pa.Array]:
    """A function that gives each key its pieces: hashes such that any two keys reaching num/den share one.

    A pair that reaches the threshold has a common subsequence of exactly the
    required overlap L.  Cut that into parts of six to nine characters.  The
    characters that either key has beside it number at most 2L * den / num - 2L,
    so in some part both keys together skip no more than that part's budget.
    Each key therefore emits, for every L its length allows up to ``longest``
    and every part, the strings it holds there after skipping up to the budget.
    The first part starts with the key and the last one ends with it; parts
    between may start later by as many characters as the key has beside L.

    A piece holds a hash of L, part and string in its upper 56 bits, then the
    part's budget and the characters skipped, four bits each.
    """
    rng = np.random.default_rng(7)
    weights = rng.integers(1, 2**63, 64, np.uint64) | np.uint64(1)

    def overlaps(length: int) -> list[int]:
        partners = range(max(1, -(-length * num // (2 * den - num))), length * (2 * den - num) // num + 1)
        return sorted({-(-num * (length + other) // (2 * den)) for other in partners})

    def parts(overlap: int) -> list[tuple[int, int, int]]:
        """(start, size, budget) of each part; the budgets and one for each part exceed what a pair can skip."""
        n = 1 if overlap < 10 else 2 if overlap < 18 else overlap // 6
        spare = 2 * overlap * den // num - 2 * overlap + 1 - n
        out, start = [], 0
        for k in range(n):
            size = overlap // n + (k < overlap % n)
            out.append((start, size, spare // n + (k < spare % n)))
            start += size
        return out

    def layout(length: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """For each overlap and part: the positions of the characters taken, the low bits and the seed of the hash."""
        out = []
        for overlap in overlaps(length):
            if overlap > longest:
                continue
            beside, cut = length - overlap, parts(overlap)
            for k, (start, size, budget) in enumerate(cut):
                taken, low = [], []
                for skipped in range(min(beside, budget) + 1):
                    window = size + skipped
                    if k == 0:
                        picks = [(*c, window - 1) for c in combinations(range(window - 1), size - 1)]
                    elif k == len(cut) - 1:
                        first = length - window
                        picks = [(first, *c) for c in combinations(range(first + 1, length), size - 1)]
                    else:
                        picks = [
                            (at, *c, at + window - 1)
                            for at in range(start, start + beside - skipped + 1)
                            for c in combinations(range(at + 1, at + window - 1), size - 2)
                        ]
                    taken += picks
                    low += [budget << 4 | skipped] * len(picks)
                if taken:
                    out.append((np.array(taken), np.array(low, np.uint64), overlap * 64 + k + 1))
        return out

    layouts: dict[int, list[tuple[np.ndarray, np.ndarray, int]]] = {}

    def pieces(keys: pa.Array) -> pa.Array:
        texts = keys.to_pylist()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        each: list[np.ndarray] = [np.zeros(0, np.int64)] * len(texts)
        for length in np.unique(lengths).tolist():
            if length not in layouts:
                layouts[length] = layout(length) if length else []
            plan = layouts[length]
            if not plan:
                continue
            rows = np.flatnonzero(lengths == length)
            codes = np.frombuffer("".join(texts[r] for r in rows).encode("utf-32-le"), np.uint32).reshape(len(rows), length)
            codes = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            codes ^= codes >> np.uint64(29)
            found = []
            for taken, low, seed in plan:
                h = np.full((len(rows), len(taken)), seed * 0x5851F42D4C957F2D % 2**64, np.uint64)
                for j in range(taken.shape[1]):
                    h += codes[:, taken[:, j]] * weights[j]
                h ^= h >> np.uint64(32)
                h *= np.uint64(0xD6E8FEB86659FD93)
                found.append((h & np.uint64(2**64 - 256)) | low)
            for row, values in zip(rows.tolist(), np.concatenate(found, axis=1).view(np.int64)):
                each[row] = values
        ends = np.cumsum([0, *map(len, each)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(each)))

    return pieces


def _make_nearest():
    lcs = lcs_length

    def nearest(keys: list[str], labels: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each key's most similar label, the first of equals: its position, their common length and summed length.

        Bit-parallel as ``lcs_length``, with one machine word for each key, so
        a label is compared with all keys at once; longer keys go one by one.
        """
        sizes = np.fromiter(map(len, keys), np.int64, len(keys))
        best, at = np.zeros(len(keys)), np.full(len(keys), -1)
        common, total = np.zeros(len(keys), np.int64), np.ones(len(keys), np.int64)
        short = np.flatnonzero(sizes <= 64)
        masks: dict[str, np.ndarray] = {}
        for i, row in enumerate(short.tolist()):
            for bit, ch in enumerate(keys[row]):
                if ch not in masks:
                    masks[ch] = np.zeros(len(short), np.uint64)
                masks[ch][i] |= np.uint64(1 << bit)
        held = np.zeros(len(short), np.uint64)
        for mask in masks.values():
            held |= mask
        v, u, w = (np.empty(len(short), np.uint64) for _ in range(3))
        short_sizes, short_best = sizes[short], np.zeros(len(short))
        for k, label in enumerate(labels):
            v.fill(2**64 - 1)
            for ch in label:
                mask = masks.get(ch)
                if mask is not None:
                    np.bitwise_and(v, mask, u)
                    np.subtract(v, u, w)
                    np.add(v, u, v)
                    np.bitwise_or(v, w, v)
            np.invert(v, v)
            np.bitwise_and(v, held, v)
            score = 2.0 * np.bitwise_count(v) / (short_sizes + len(label))
            better = np.flatnonzero(score > short_best)
            if len(better):
                short_best[better] = score[better]
                rows = short[better]
                at[rows], common[rows], total[rows] = k, np.bitwise_count(v[better]), sizes[rows] + len(label)
        for row in np.flatnonzero(sizes > 64).tolist():
            size = int(sizes[row])
            for k, label in enumerate(labels):
                n = size + len(label)
                if 2.0 * min(size, len(label)) / n > best[row]:
                    c = lcs(keys[row], label)
                    if 2.0 * c / n > best[row]:
                        best[row], at[row], common[row], total[row] = 2.0 * c / n, k, c, n
        return at, common, total

    return nearest


nearest_labels = _make_nearest()


def _make_close():
    lcs = lcs_length
    columns, slice_keys, cells, at_once = 256, 1 << 14, 1 << 15, 1 << 15

    def letter_sets(chars: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
        """A set of 64 bits for each row: its characters, the i-th repeat of one apart from the first; frequent ones share no bit."""
        order = np.lexsort((chars, rows))
        token = rows[order] * (int(chars.max(initial=0)) + 1) + chars[order]
        run = np.flatnonzero(np.diff(token, prepend=-1))
        repeat = np.arange(len(token)) - np.repeat(run, np.diff(run, append=len(token)))
        _, kind, counts = np.unique(chars[order] + repeat * (int(chars.max(initial=0)) + 1), return_inverse=True, return_counts=True)
        bit = np.empty(len(counts), np.uint64)
        bit[np.argsort(-counts, kind="stable")] = np.arange(len(counts)) % 64
        out = np.zeros(n_rows, np.uint64)
        np.bitwise_or.at(out, rows[order], np.uint64(1) << bit[kind])
        return out

    def close(keys: list[str], labels: list[str], num: int, den: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """All pairs that reach num/den, in batches: position of the key, position of the label, common length.

        Keys lie sorted by length, so those a label can reach are one slice.
        A key's letters that the label lacks are beside any common subsequence;
        keys with more of them than the threshold allows are skipped with a
        few machine instructions each.  The others are measured bit-parallel as
        in ``lcs_length``, many pairs at once.
        """
        sizes = np.fromiter(map(len, [*keys, *labels]), np.int64, len(keys) + len(labels))
        codes = np.frombuffer("".join([*keys, *labels]).encode("utf-32-le"), np.uint32)
        known, chars = np.unique(codes, return_inverse=True)
        letters = letter_sets(chars, np.repeat(np.arange(len(sizes)), sizes), len(sizes))
        starts = np.cumsum(sizes) - sizes
        by_size = np.argsort(sizes[:len(keys)], kind="stable")
        label_order = len(keys) + np.argsort(sizes[len(keys):], kind="stable")
        runs = np.split(label_order, np.flatnonzero(np.diff(sizes[label_order])) + 1)

        for first in range(0, len(keys), slice_keys):
            some = by_size[first:first + slice_keys]
            la, n = sizes[some], len(some)
            # For each character the places where a key has it, and an empty row for the end of a label.
            row = np.repeat(np.arange(n), la)
            place = np.arange(len(row)) - np.repeat(np.cumsum(la) - la, la)
            held = place < 64
            row, place = row[held], place[held]
            places = np.zeros((columns + 1) * n, np.uint64)
            np.bitwise_or.at(places, chars[starts[some][row] + place] % columns * n + row, np.uint64(1) << place.astype(np.uint64))
            whole = np.uint64(2**64 - 1) >> (64 - np.clip(la, 1, 64)).astype(np.uint64)

            def measure(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                need = -(-num * (la[i] + sizes[j]) // (2 * den))
                used, label = np.unique(j, return_inverse=True)
                v = np.full(len(i), 2**64 - 1, np.uint64)
                for t in range(int(sizes[used].max())):
                    at = np.minimum(starts[used] + t, len(chars) - 1)
                    mask = places.take(np.where(t < sizes[used], chars[at] % columns, columns).take(label) * n + i)
                    mask &= v
                    v = (v + mask) | (v - mask)
                common = np.bitwise_count(~v & whole[i]).astype(np.int64)
                # Exact for keys of up to 64 characters, unless two characters share a column and make it too large.
                for k in np.flatnonzero((la[i] > 64) | ((common >= need) & (len(known) > columns))).tolist():
                    common[k] = lcs(keys[some[i[k]]], labels[j[k] - len(keys)])
                good = common >= need
                return some[i[good]], j[good] - len(keys), common[good]

            waiting: list[tuple[np.ndarray, np.ndarray]] = []
            n_waiting = 0
            for run in runs:
                lb = int(sizes[run[0]]) if len(run) else 0
                need = -(-num * (la + lb) // (2 * den))
                able = np.flatnonzero((need <= np.minimum(la, lb)) & (la > 0))
                if not lb or not len(able):
                    continue
                low, high = int(able[0]), int(able[-1]) + 1
                spare, window = np.minimum(la - need, 64)[low:high].astype(np.uint8), letters[some[low:high]]
                step = max(1, cells // (high - low))
                for k in range(0, len(run), step):
                    group = run[k:k + step]
                    found = np.flatnonzero(np.bitwise_count(window & ~letters[group, None]) <= spare)
                    if len(found):
                        waiting.append((found % (high - low) + low, group[found // (high - low)]))
                        n_waiting += len(found)
                        if n_waiting >= at_once:
                            yield measure(*map(np.concatenate, zip(*waiting)))
                            waiting, n_waiting = [], 0
            if waiting:
                yield measure(*map(np.concatenate, zip(*waiting)))

    return close


# All pairs of a block of keys and a block of labels that reach a threshold.
close_pairs = _make_close()


def _make_closest():
    close = close_pairs

    def closest(keys: list[str], labels: list[str], num: int, den: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``nearest_labels``, but only for keys with a label that reaches num/den; the others have position -1."""
        key_sizes, label_sizes = (np.fromiter(map(len, texts), np.int64, len(texts)) for texts in (keys, labels))
        best, at = np.zeros(len(keys)), np.full(len(keys), -1)
        common, total = np.zeros(len(keys), np.int64), np.ones(len(keys), np.int64)
        for i, j, c in close(keys, labels, num, den):
            n = key_sizes[i] + label_sizes[j]
            score = 2.0 * c / n
            order = np.lexsort((j, -score, i))
            order = order[np.diff(i[order], prepend=-1) > 0]
            i, j, c, n, score = i[order], j[order], c[order], n[order], score[order]
            better = (score > best[i]) | ((score == best[i]) & (j < at[i]))
            i = i[better]
            best[i], at[i], common[i], total[i] = score[better], j[better], c[better], n[better]
        return at, common, total

    return closest


closest_labels = _make_closest()
