"""Token ids of whole texts from a tokenizer file."""

from __future__ import annotations

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE

# Words that an encoder remembers, at most; beyond, it keeps those that it met again.
_CACHED = 500_000
_CHARACTERS_AT_ONCE = 1 << 18
# Unicode's White_Space characters.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = "".join(chr(b if b in _PRINTABLE else 256 + sum(c not in _PRINTABLE for c in range(b))) for b in range(256))
_SPACE = _BYTES[32]
_ENCODERS: dict[str, "Encoder"] = {}


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A file in the given folder, or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "Encoder":
    """This process's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[path] = Encoder(Tokenizer.from_file(path))
    return _ENCODERS[path]


def _groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in lists of about a million characters."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= _CHARACTERS_AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


class _Column:
    """Numbers in one array, to which more are added in amortised constant time."""

    def __init__(self, values: np.ndarray):
        self._all, self.size = values, len(values)

    def add(self, values: np.ndarray) -> None:
        size = self.size + len(values)
        if size > len(self._all):
            self._all = np.concatenate([self.values, np.empty(size + self.size, self._all.dtype)])
        self._all[self.size : size] = values
        self.size = size

    @property
    def values(self) -> np.ndarray:
        return self._all[: self.size]


class _Numbers(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after the other, and how many each list has."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum())), sizes


class Encoder:
    """Encodes as the tokenizer does, but each distinct word once.

    For byte-level tokenizers that split a text into runs of letters, of digits
    and of other signs, each with the space before it, and runs of white space.
    A text that holds a special token's string is encoded in one piece.
    """

    # Letters and digits; other signs, with the letters after an apostrophe; white space.
    _UNITS = re.compile(r" ?[^\W_]+| ?(?:[^\w{0}]|_)+(?:(?<=')[^\W_]+)?|[{0}]+(?![^{0}])|[{0}]+".format(_WHITE))

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        # The same vocabulary and merges, for words that are split off already. None comes twice, so the model remembers none.
        model = json.loads(tokenizer.to_str())["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model.pop("merges")]
        self._words = Tokenizer(BPE(merges=merges, cache_capacity=0, **{k: v for k, v in model.items() if k != "type" and v is not None}))
        vocabulary = tokenizer.get_vocab()
        self._begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self._begins[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
        self._special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._forget(np.zeros(0, np.int64))

    def _forget(self, kept: np.ndarray) -> None:
        """Remember only the units with these numbers, in ascending order."""
        if len(kept):
            units = list(self._known)
            sizes, ids = self._sizes.values[kept], self._ids_of(kept)
        else:
            units, sizes, ids = [], np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self._known = _Numbers((units[k], n) for n, k in enumerate(kept.tolist()))
        # Ids of all units one after the other, where each unit's begin, and how many it has.
        self._ids, self._sizes, self._starts = map(_Column, (ids, sizes, sizes.cumsum() - sizes))
        self._met_again = _Column(np.zeros(len(kept), bool))

    def _ids_of(self, numbers: np.ndarray) -> np.ndarray:
        """Ids of the units with these numbers, one after the other."""
        sizes = self._sizes.values[numbers]
        ends = sizes.cumsum()
        at = np.repeat(self._starts.values[numbers] - (ends - sizes), sizes)
        at += np.arange(len(at))
        return self._ids.values[at]

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _joined([e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _spaced_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of letters, each with a space before it, and how many each has.

        They go to the tokenizer's model together, already split and spelt in its
        characters; an id that begins with a space begins the next word.
        """
        spelt = charmap_decode("".join(words).encode(), "strict", _BYTES)[0].replace(_SPACE, " " + _SPACE).split(" ")[1:]
        found = self._words.encode_batch_fast([spelt], is_pretokenized=True, add_special_tokens=False)[0]
        ids = np.array(found.ids, np.uint32)
        return ids, np.diff(np.flatnonzero(self._begins[ids]), append=len(ids))

    def _learn(self, new: list[str]) -> None:
        """Encode units that were numbered last."""
        spaced = [u[0] == " " and u[1:].isalpha() for u in new]
        kinds = np.array(spaced, bool)
        sizes, starts = np.empty((2, len(new)), np.int64)
        for kind, encoded in ((True, self._spaced_words), (False, self._encoded)):
            ids, mine = encoded([u for u, s in zip(new, spaced) if s == kind])
            sizes[kinds == kind], starts[kinds == kind] = mine, self._ids.size + mine.cumsum() - mine
            self._ids.add(ids)
        self._sizes.add(sizes)
        self._starts.add(starts)
        self._met_again.add(np.zeros(len(new), bool))

    def _numbered(self, split: list[list[str]]) -> np.ndarray:
        """The numbers of all units, whose ids are known from here on."""
        if len(self._known) > _CACHED:
            kept = np.flatnonzero(self._met_again.values)
            self._forget(kept if len(kept) < _CACHED // 2 else kept[:0])
        before = len(self._known)
        numbers = np.fromiter(map(self._known.__getitem__, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        self._met_again.values[numbers[numbers < before]] = True
        if len(self._known) > before:
            self._learn(list(islice(reversed(self._known), len(self._known) - before))[::-1])
        return numbers

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's ids as unsigned 32-bit integers in this machine's byte order."""
        for some in _groups(texts):
            special = [any(s in t for s in self._special) for t in some]
            split = [[] if s else self._UNITS.findall(t) for s, t in zip(special, some)]
            numbers = self._numbered(split)
            ids = self._ids_of(numbers).tobytes()
            ends = np.append(0, self._sizes.values[numbers].cumsum())[np.cumsum([0, *map(len, split)])] * 4
            for text, whole, start, end in zip(some, special, ends.tolist(), ends[1:].tolist()):
                yield self._encoded([text])[0].tobytes() if whole else ids[start:end]
