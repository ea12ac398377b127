"""Packing tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut into pieces. Pieces are dealt into groups
of bounded size, and each group is packed on its own: best fit, longest first, then
a local search that moves pieces from emptier to fuller sequences, one for one or
two for one, as long as that raises the sum of squared fills. This empties
sequences. What is still not full goes on to the next round, in fewer groups, until
one group holds all that is left.
"""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import blocks, prepare, save, span_hashes, text_bytes

PIECES_PER_GROUP = 20_000
END = 0
# Words remembered by a task before its memory starts afresh: some 35 bytes each, 35 MB in all.
REMEMBERED = 1_000_000
# Lower-case letters, then punctuation or nothing: two runs that are tokenised on their own.
LETTERS_AND_MARKS = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def _plain(text: str) -> str:
    """Lower case for texts in Latin-1, where that changes letters one by one; others as they are."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text.lower()


class WordTokenizer:
    """Token ids of whole texts, remembering those of frequent words.

    For vocabularies that ignore case and white space and never join words across
    it, the ids of a text are those of its words in order.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # Marks such as an end-of-text sign have ids of their own, wherever a text spells them out.
        self.marks = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)", re.IGNORECASE)
        # Letters need no normalising and no pattern to split them, so the model takes many words as one text.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        """Start with an empty memory: sorted hashes of words, and where the ids of each lie."""
        self.hashes, self.starts, self.sizes = (np.empty(0, t) for t in (np.uint64, np.int64, np.int64))
        self.ids = np.empty(0, "<u2")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit little-endian integers, with an end mark."""
        out: list[np.ndarray] = []
        for lo, hi in blocks(texts):
            marked = {i for i in range(lo, hi) if self.marks.search(texts[i])}
            ids, bounds = self._by_word(["" if i in marked else _plain(texts[i]) for i in range(lo, hi)])
            out += [self._whole(texts[i]) if i in marked else np.append(ids[start:end], END).astype("<u4")
                    for i, start, end in zip(range(lo, hi), bounds, bounds[1:])]
        return out

    def _by_word(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        """The ids of all texts, put together from those of their words, and where each text's begin."""
        data, text_at, space = text_bytes(texts)
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        words, first, word = np.unique(span_hashes(data, starts, ends, fold_case=False), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.hashes, words)
        new = np.ones(len(words), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != words[inside]
        if new.any():
            raw = data.tobytes()
            found = self._ids_of([raw[s:e].decode() for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 2
            self.hashes = np.insert(self.hashes, at[new], words[new])
            self.starts = np.insert(self.starts, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), "<u2")])
            at = np.searchsorted(self.hashes, words)
        sizes = self.sizes[at][word]
        until = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.starts[at][word] - until[:-1], sizes) + np.arange(until[-1])
        return self.ids[places], until[np.searchsorted(starts, text_at)].tolist()

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of different words. Those of letters are read as one text, which takes a fraction of the time."""
        spelled = [found.groups() if (found := LETTERS_AND_MARKS.fullmatch(w)) else ("", w) for w in words]
        letters = list({first for first, _ in spelled if first})
        ids = np.array(self.letters.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u2")
        ends = (2 * np.flatnonzero(self.ends_word[ids]) + 2).tolist()
        if len(ends) != len(letters):  # the tokens don't tell where a word ends
            return [np.array(e.ids, "<u2").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        data, known = ids.tobytes(), {"": b""}
        known.update((word, data[start:end]) for word, start, end in zip(letters, [0, *ends], ends))
        others = list({rest for _, rest in spelled if rest not in known})
        for rest, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[rest] = np.array(found.ids, "<u2").tobytes()
        return [known[first] + known[rest] for first, rest in spelled]

    def _whole(self, text: str) -> np.ndarray:
        return np.array([*self.tokenizer.encode(text, add_special_tokens=False).ids, END], "<u4")


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokeniser per Python worker; reading its vocabulary takes a while."""
    return WordTokenizer(path)


def tokenize_pieces(docs: DataFrame, capacity: int, tokenizer: str | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, each ending document closed by token 0.

    ``ids`` holds unsigned 32-bit little-endian integers. Null texts count as empty
    and have the end mark alone. ``tokenizer`` defaults to ``word_bpe_49k.json`` in
    the folder that TOKENIZER_DIR names.
    """
    prepare(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokenizer(path)
        for batch in batches:
            out = []
            for doc, ids in zip(batch["doc_id"], words.encode(batch["text"].fillna("").tolist())):
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    out.append((doc, piece, start, len(part), part.tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])
        words.forget()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices per sequence: longest first, each into the fullest sequence that has room."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while some sequence has exactly r tokens free
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = rooms >> lengths[i] << lengths[i]
        if fitting:
            room = (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
            bins[target].append(i)
        else:
            room, target = capacity, len(bins)
            bins.append([i])
        room -= lengths[i]
        with_room[room].append(target)
        rooms |= 1 << room
    return bins


class _Rooms:
    """Where pieces fit: all open sequences, by what each could hold if one of its pieces, or none, left."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.sizes = 0  # bit s is set while a piece of size s would exactly fill some sequence
        self.rooms: dict[int, int] = defaultdict(int)  # per size, a bit for the free room of each such sequence
        self.holders: dict[tuple[int, int], set[int]] = defaultdict(set)

    def _places(self, members: list[int], fill: int) -> list[tuple[int, int]]:
        room = self.capacity - fill
        return [(room + taken, room) for taken in {0, *(self.lengths[i] for i in members)}]

    def add(self, sequence: int, members: list[int], fill: int) -> None:
        for size, room in self._places(members, fill):
            self.holders[size, room].add(sequence)
            self.rooms[size] |= 1 << room
            self.sizes |= 1 << size

    def remove(self, sequence: int, members: list[int], fill: int) -> None:
        for size, room in self._places(members, fill):
            self.holders[size, room].discard(sequence)
            if not self.holders[size, room]:
                self.rooms[size] &= ~(1 << room)
                if not self.rooms[size]:
                    self.sizes &= ~(1 << size)

    def tightest(self, give: int, widest: int) -> tuple[int, int] | None:
        """Size and free room of the sequence that ``give`` tokens fill best in exchange for a smaller piece or none."""
        sizes = self.sizes >> give
        left = 0
        while sizes and left < widest:
            skip = (sizes & -sizes).bit_length() - 1
            left, sizes = left + skip, sizes >> skip
            room = self.rooms[give + left].bit_length() - 1
            if room > left:
                return give + left, room
            left, sizes = left + 1, sizes >> 1
        return None


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search that empties the emptiest sequences into the room of all others.

    A step gives one or two pieces of the emptiest sequence to a fuller one and takes
    back one smaller piece or none, so the sum of squared fills grows with every step.
    Partners are looked up by free room among all open sequences. When no step is left
    for a sequence, the next emptiest has its turn; after all had one, they start again,
    as exchanges among fuller sequences may have made room. The search ends when two
    passes in a row emptied nothing, or once no more sequences are left than all tokens need.
    """
    bins = [list(b) for b in bins]
    fill = [sum(lengths[i] for i in b) for b in bins]
    needed, count = -(-sum(fill) // capacity), len(bins)
    if count <= needed:
        return bins
    idle = 0
    while count > needed and idle < 2:
        before, steps = count, 0
        rooms = _Rooms(lengths, capacity)
        turns = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=lambda b: -fill[b])
        for b in turns:
            rooms.add(b, bins[b], fill[b])
        while turns and count > needed:
            low = turns.pop()
            rooms.remove(low, bins[low], fill[low])
            widest = capacity - min((fill[b] for b in turns[-1:]), default=capacity)
            while bins[low] and (step := _best_step(bins[low], fill[low], rooms, widest)):
                _exchange(low, step, bins, fill, rooms)
                steps += 1
            count -= not bins[low]
        idle = 0 if count < before else idle + 1 if steps else 2
    return _join_small([b for b in bins if b], lengths, capacity)


def _exchange(low: int, step: tuple[list[int], int, int], bins: list[list[int]], fill: list[int], rooms: _Rooms) -> None:
    """Carry out one step between the sequence ``low`` and one that has the place."""
    give, size, room = step
    full = next(iter(rooms.holders[size, room]))
    rooms.remove(full, bins[full], fill[full])
    take = [next(i for i in bins[full] if rooms.lengths[i] == size - room)] if size > room else []
    gain = sum(rooms.lengths[i] for i in give) - (size - room)
    bins[low] = [i for i in bins[low] if i not in give] + take
    bins[full] = [i for i in bins[full] if i not in take] + give
    fill[low] -= gain
    fill[full] += gain
    if fill[full] < rooms.capacity:
        rooms.add(full, bins[full], fill[full])


def _best_step(low: list[int], fill: int, rooms: _Rooms, widest: int) -> tuple[list[int], int, int] | None:
    """The exchange that raises the sum of squared fills most: pieces to give, and where they go."""
    lengths, capacity = rooms.lengths, rooms.capacity
    kinds: dict[int, list[int]] = defaultdict(list)
    for i in low:
        kinds[lengths[i]].append(i)
    gives = {size: same[:1] for size, same in kinds.items()}
    for a, same in kinds.items():
        for b, others in kinds.items():
            if a < b:
                gives.setdefault(a + b, [same[0], others[0]])
        if len(same) > 1:
            gives.setdefault(2 * a, same[:2])
    best, most = None, 0
    for give, pieces in gives.items():
        if place := rooms.tightest(give, widest):
            size, room = place
            gain = give - (size - room)
            squares = gain * (capacity - room - fill + gain)
            if squares > most:
                best, most = (pieces, size, room), squares
    return best


def _join_small(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Join sequences that are at most half full, until no more than one is left."""
    out, small, fill = [], [], 0
    for members in bins:
        size = sum(lengths[i] for i in members)
        if 2 * size > capacity:
            out.append(members)
        elif 2 * (fill + size) > capacity:
            out.append(small + members)
            small, fill = [], 0
        else:
            small, fill = small + members, fill + size
    return out + [small] if small else out


def _packer(capacity: int, level: int, last: bool):
    """Packs the lengths of one group. Sequences with room stay open unless this is the last round; ``_free``
    marks those of them that are at most half full, of which a group has one at most."""

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_piece", ignore_index=True)
        lengths = group["_length"].tolist()
        bins = improve(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset, open_, free = (np.zeros(len(group), t) for t in (np.int64, np.int64, bool, bool))
        for n, members in enumerate(bins):
            at = 0
            for i in members:
                sequence[i], offset[i] = (level << 56) + (key[0] << 24) + n, at
                at += lengths[i]
            open_[members] = not last and at < capacity
            free[members] = not last and 2 * at <= capacity
        return group[["_piece", "_length"]].assign(sequence_id=sequence, offset=offset, _open=open_, _free=free)

    return run


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the place in the sequence) to pieces of 1 to ``capacity`` tokens.

    Only numbers and lengths of pieces are dealt into groups. The pieces themselves, with
    their tokens, meet their places in one join at the end.
    """
    prepare(pieces.sparkSession)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    stored = save(pieces.select(*kept, F.monotonically_increasing_id().alias("_piece")), "pieces")
    rest = stored.select("_piece", F.col(length_col).alias("_length"))
    done, level, count = None, 0, rest.count()
    while True:
        groups = max(1, math.ceil(count / PIECES_PER_GROUP))
        last = groups == 1

        deal = F.pmod(F.xxhash64(F.lit(level), "_piece"), F.lit(groups)).alias("_group")
        # A group takes seconds to pack but few bytes, so the number of tasks is set by groups and not by size.
        packed = rest.select("*", deal).repartition(2 * groups, "_group").groupBy("_group").applyInPandas(
            _packer(capacity, level, last), "_piece long, _length int, sequence_id long, offset long, _open boolean, _free boolean")
        if last:
            places = packed if done is None else done.union(packed)
            return stored.join(places.select("_piece", "sequence_id", "offset").hint("shuffle_hash"), "_piece").drop("_piece")
        packed = save(packed, "packed")
        left, going_on = packed.where("_open").count(), F.col("_open")
        if left > count / 2:
            # Most pieces are too long to share sequences, so new groups would pack them no better.
            # Only what each group could not fill half goes on.
            left, going_on = packed.where("_free").count(), F.col("_free")
        full = packed.where(~going_on)
        done = full if done is None else done.union(full)
        rest, count, level = packed.where(going_on).select("_piece", "_length"), left, level + 1
