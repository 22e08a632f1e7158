"""Token ids of whole texts, encoding each distinct piece between spaces once.

A vocabulary of the tokenizers library splits a text before a single space that
stands between two other characters, and after a run of letters.  A text's ids
are therefore those of its pieces in order, and a piece seen before need not be
encoded again.  Natural text repeats its words, so this is several times faster
than encoding every text as a whole, with the same ids.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache
from itertools import chain
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lethe.llm import text as T

CACHE_PIECES = 1_500_000
LONG = 500  # bytes; from here on, texts could be made up to share a plain hash
SLICE_BYTES = 1 << 21
JOINED = 100  # words that the library encodes in one text
START = "\0"  # marks a piece that no space precedes
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"
_CUT = re.compile(r"(?<=\S) (?=\S)")
_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Encoder:
    """Encodes texts with a vocabulary file of the tokenizers library.

    Ids come as bytes, four for each id, little-endian.  No special tokens are
    added; their names inside a text mean what they mean to the library.

    Known pieces are found by 64-bit hashes in a sorted array, and their ids are kept in
    another: a worker holds them for as long as it lives, and strings would take five
    times as much memory.
    """

    def __init__(self, path: str):
        # Tasks already share out the cores; threads of the library's own add time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keys = np.zeros(0, np.uint64)  # sorted hashes of known pieces
        self.places = np.zeros(0, np.int32)  # where each of them stands in ``ends``
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)  # of each piece's ids, after a zero
        # A text that is one id and joins no letters beside it.
        marks = ((mark, self._library([mark])[0]) for mark in ("\n", "\n.\n"))
        self.mark = next(((mark, ids[0]) for mark, ids in marks if len(ids) == 1), None)
        self.model = self._model()

    def _forms(self, text: str) -> list[str]:
        """What the vocabulary's own model gets to see of a text."""
        tokenizer = self.tokenizer
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [form for form, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _model(self):
        """The vocabulary's model by itself, for words of the letters A to Z.

        All that the steps before it do to such a word is to mark a space before it
        and to change its case.  Leaving them out more than halves the time.  Returns
        the model, the space's mark, whether case is dropped, and a form of one id
        that stands between words; None if the steps do anything else.
        """
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        if self.tokenizer.pre_tokenizer is None:
            return None
        bare, spaced = self._forms(_LETTERS), self._forms(" " + _LETTERS)
        if len(spaced) != 1 or bare not in ([_LETTERS], [_LETTERS.lower()]) or not spaced[0].endswith(bare[0]):
            return None
        model = Tokenizer(self.tokenizer.model)
        model.pre_tokenizer = WhitespaceSplit()
        for form in chain(self._forms("\n"), self._forms(".")):
            ids = model.encode(form, add_special_tokens=False).ids
            if len(ids) == 1:
                return model, spaced[0].removesuffix(bare[0]), bare[0] != _LETTERS, form, ids[0]
        return None

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(one.ids, np.uint32) for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @staticmethod
    def _parts(piece: str) -> list[str]:
        """A piece cut after its letters and around a line end, where ids cannot join.

        A letter may turn into one with a loose accent in lower case, which joins
        punctuation after it, so the letters are judged in lower case too.
        """
        if START in piece[1:]:
            return [piece]
        line, feed, rest = piece.partition("\n")
        if feed and line.strip(START) and not line[-1].isspace() and rest and not rest[0].isspace():
            return [*Encoder._parts(line), START + "\n", *Encoder._parts(START + rest)]
        word = piece.rstrip(_PUNCTUATION)
        if len(word) < len(piece) and word.removeprefix(START).lower().isalpha():
            return [word, START + piece[len(word):]]
        return [piece]

    def _words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of texts of letters, after a space or not; many are encoded at once."""
        if self.mark is None:
            return self._library(words)
        mark, mark_id = self.mark
        groups = _groups(words)
        out = []
        for group, ids in zip(groups, self._library([mark.join(group) for group in groups])):
            cuts = np.flatnonzero(ids == mark_id)
            if len(cuts) != len(group) - 1:  # the mark's id stands for letters too
                out += self._library(group)
                continue
            starts, ends = [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)]
            out += [ids[a:b] for a, b in zip(starts, ends)]
        return out

    def _plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of pieces of the letters A to Z, in order, and how many each has."""
        model, space, lower, mark, mark_id = self.model
        forms = [x[1:] if x[:1] == START else space + x for x in words]
        joined = [f" {mark} ".join(group) for group in _groups(forms)]
        if lower:
            joined = [text.lower() for text in joined]
        ids = [one.ids + [mark_id] for one in model.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(ids), np.uint32, sum(map(len, ids)))
        ends = np.flatnonzero(ids == mark_id)
        return ids[ids != mark_id], np.diff(ends, prepend=-1) - 1

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Places of pieces by their hashes, -1 for unknown ones."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.places[at], -1)

    def _add(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        keys = piece_keys(pa.array(pieces, pa.string()))
        order = np.argsort(keys)
        places = (len(self.ends) - 1 + order).astype(np.int32)
        at = np.searchsorted(self.keys, keys[order])
        self.keys, self.places = np.insert(self.keys, at, keys[order]), np.insert(self.places, at, places)
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths, dtype=np.int64)])

    def _forget(self) -> None:
        """Keep only the pieces learned first, which are the common ones."""
        kept = self.places < CACHE_PIECES * 3 // 4
        self.keys, self.places = self.keys[kept], self.places[kept]
        self.ends = self.ends[:len(self.keys) + 1].copy()
        self.ids = self.ids[:self.ends[-1]].copy()

    def _ids(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the known pieces ``at``, in order, and how many each has."""
        starts = self.ends[at]
        lengths = self.ends[at + 1] - starts
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))], lengths

    def _learn(self, pieces: list[str]) -> None:
        letters = [piece for piece in pieces if piece.isalpha()]
        whole = set(letters)
        cut = [(piece, self._parts(piece)) for piece in pieces if not piece.isalpha()]
        parts = dict.fromkeys(chain.from_iterable(some for _, some in cut))
        parts = [x for x in parts if x not in whole]
        unknown = self._find(piece_keys(pa.array(parts, pa.string()))) < 0
        new = [x for x, wanted in zip(parts, unknown.tolist()) if wanted]
        letters += [x for x in new if x.removeprefix(START).isalpha()]
        other = [x for x in new if not x.removeprefix(START).isalpha()]
        if self.model:
            plain = [x for x in letters if x.isascii()]
            if plain:
                self._add(plain, *self._plain_words(plain))
            letters = [x for x in letters if not x.isascii()]
        text = lambda x: x[1:] if x[:1] == START else " " + x
        ids = self._words([text(x) for x in letters]) + self._library([text(x) for x in other])
        if ids:
            self._add(letters + other, np.concatenate(ids), np.array([len(x) for x in ids]))
        cut = [(piece, some) for piece, some in cut if len(some) > 1]
        if cut:
            ids, lengths = self._ids(self._find(piece_keys(pa.array([x for _, some in cut for x in some], pa.string()))))
            first = np.cumsum([0, *(len(some) for _, some in cut[:-1])])
            self._add([piece for piece, _ in cut], ids, np.add.reduceat(lengths, first))

    def _split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts, as a dictionary array, and how many each text has."""
        split = pc.split_pattern(pa.array([START + text for text in texts], pa.string()), " ")
        pieces, counts = split.flatten().dictionary_encode(), np.diff(split.offsets.to_numpy())
        # A space beside other white space or at an end of the text is no place to cut.
        bare = pc.replace_substring_regex(pieces.dictionary, "^\\x00", "")
        odd = pc.or_(pc.equal(bare, ""), pc.not_equal(bare, pc.utf8_trim_whitespace(bare))).to_numpy(zero_copy_only=False)
        marked = [i for i, text in enumerate(texts) if START in text]  # these stay whole
        if not odd.any() and not marked:
            return pieces, counts
        owner = np.repeat(np.arange(len(texts)), counts)
        again = np.union1d(owner[odd[pieces.indices.to_numpy()]], np.array(marked, np.int64)).tolist()
        cut = [[texts[i]] if START in texts[i] else _CUT.split(texts[i]) for i in again]
        kept = np.ones(len(texts), bool)
        kept[again] = False
        counts[again] = [len(some) for some in cut]
        flat = pa.array([START + x if i == 0 else x for some in cut for i, x in enumerate(some)], pa.string())
        both = pa.concat_arrays([split.flatten().filter(pa.array(kept[owner])), flat])
        owner = np.concatenate([owner[kept[owner]], np.repeat(again, counts[again])])
        return both.take(pa.array(np.argsort(owner, kind="stable"))).dictionary_encode(), counts

    def encode(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        pieces, counts = self._split(texts)
        keys = piece_keys(pieces.dictionary)
        at = self._find(keys)
        if (at < 0).any():
            self._learn(pieces.dictionary.filter(pa.array(at < 0)).to_pylist())
            at = self._find(keys)
        ids, lengths = self._ids(at[pieces.indices.to_numpy()])
        ends = (4 * np.cumsum(lengths)[np.cumsum(counts) - 1]).tolist()
        data = ids.astype("<u4").tobytes()
        if len(self.keys) > CACHE_PIECES:
            self._forget()
        return [data[a:b] for a, b in zip([0, *ends], ends)]


def piece_keys(pieces: pa.Array) -> np.ndarray:
    """A 64-bit hash of each piece."""
    keys = [T.range_hash(T.prefix_hash(c.data), c.offsets[:-1], c.offsets[1:]) for c in T.chunks(pieces)]
    keys = np.concatenate([np.zeros(0, np.uint64), *keys])
    for i in np.flatnonzero(pc.binary_length(pieces).to_numpy(zero_copy_only=False) >= LONG).tolist():
        digest = hashlib.blake2b(pieces[i].as_py().encode(), digest_size=8).digest()
        keys[i] = int.from_bytes(digest, "little")
    return keys


def _groups(words: list[str]) -> list[list[str]]:
    return [words[i:i + JOINED] for i in range(0, len(words), JOINED)]


@lru_cache(2)
def encoder(path: str) -> Encoder:
    """One encoder per vocabulary and Python worker, kept from task to task."""
    return Encoder(path)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about two megabytes of text."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    turn = np.cumsum(size) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(turn)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, null as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()
