"""Encoding of whole texts with a tokenizer file, fast enough for whole corpora.

Byte-level BPE never joins a space or line break to a visible character before
it, nor a full stop or comma to a letter before it, so a text can be cut there:
the ids of its words, in order, are the ids of the text.  Words repeat far more than texts do, so each distinct word goes through the
tokenizer once and is remembered in a bounded cache.  Texts in which a space
follows other white space are encoded in one piece.  This holds for tokenizers
that cut text the GPT-2 way, as ``byte_bpe_50k.json`` does.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 400_000  # in two halves
LONGEST_CACHED = 64  # characters; longer words hardly ever repeat
SLICE_BYTES = 4_000_000
# A space after white space, or a NUL, which marks the cuts.
UNCUTTABLE = (
    r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] |\x00"
)

# Byte-level BPE writes bytes as letters: visible Latin-1 characters stand for themselves, the others follow U+0100.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(sorted({*range(256)} - {*VISIBLE}))}
LETTER_SPACE = chr(BYTE_LETTERS[0x20])


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text, so that memory follows neither batch nor text sizes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield at, to
        at = to


class TextEncoder:
    """Token ids, or the character positions of tokens, of whole texts.

    Strings that spell a special token are ordinary text.  A null text counts
    as empty and has no tokens.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        # The words met lately and those before them, for ids and for starts.
        self._known: dict[bool, tuple[dict[str, bytes], dict[str, bytes]]] = {False: ({}, {}), True: ({}, {})}

    @property
    def vocabulary(self) -> int:
        """The number of ids."""
        return self._tokenizer.get_vocab_size()

    def _encode(self, texts: list[str], starts: bool) -> Iterator[bytes]:
        for at in range(0, len(texts), 2048):
            part = texts[at : at + 2048]
            if starts:
                for done in self._tokenizer.encode_batch(part, add_special_tokens=False):
                    yield array("I", [a for a, _ in done.offsets]).tobytes()
            else:
                for done in self._tokenizer.encode_batch_fast(part, add_special_tokens=False):
                    yield array("I", done.ids).tobytes()

    def _of_letters(self, word: str, starts: bool) -> bytes | None:
        """What the model itself gives for a word of Latin letters, which is never cut further; else None."""
        spaced = word[:1] == " "
        letters = word[1:] if spaced else word
        if not letters.isalpha():
            return None
        if letters.isascii():
            tokens = self._model.tokenize(LETTER_SPACE + letters if spaced else letters)
        elif starts or max(letters) >= "\u0250":
            return None
        else:
            tokens = self._model.tokenize(word.encode().decode("latin-1").translate(BYTE_LETTERS))
        return array("I", [max(0, t.offsets[0] - spaced) for t in tokens] if starts else [t.id for t in tokens]).tobytes()

    def _of_words(self, words: list[str], starts: bool) -> list[bytes]:
        lately, before = self._known[starts]
        found = [lately.get(w) for w in words]
        new = [i for i, x in enumerate(found) if x is None]
        for i in new:
            found[i] = before.get(words[i])
            if found[i] is None:
                found[i] = self._of_letters(words[i], starts)
        rest = [i for i in new if found[i] is None]
        for i, ids in zip(rest, self._encode([words[i] for i in rest], starts)):
            found[i] = ids
        if len(lately) + len(new) > CACHED_WORDS // 2:  # forget the older half only, so that common words stay known
            lately, before = {}, lately
            self._known[starts] = lately, before
        lately.update((words[i], found[i]) for i in new if len(words[i]) <= LONGEST_CACHED)
        return found

    def _cut(self, texts: pa.Array, starts: bool) -> Iterator[np.ndarray]:
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\x00 "), ".\n", ".\x00\n")
        words = pc.split_pattern(pc.replace_substring_regex(marked, r"([a-z])([.,])", "\\1\x00\\2"), "\x00")
        flat = words.flatten().dictionary_encode()
        names = flat.dictionary.to_pylist()
        joined = pa.array(self._of_words(names, starts), pa.large_binary()).take(flat.indices)
        ends = np.frombuffer(joined.buffers()[1], dtype=np.int64, count=len(joined) + 1) // 4
        values = np.frombuffer(joined.buffers()[2] or b"", dtype="<u4", count=int(ends[-1]))
        cuts = words.offsets.to_numpy()
        if starts:
            sizes = np.fromiter(map(len, names), dtype=np.int64, count=len(names))[flat.indices.to_numpy()]
            before = np.cumsum(sizes) - sizes
            first = np.append(before, 0)[cuts[:-1]]
            before -= np.repeat(first, np.diff(cuts))
            values = values + np.repeat(before, np.diff(ends)).astype("<u4")
        for a, b in zip(ends[cuts[:-1]], ends[cuts[1:]]):
            yield values[a:b]

    def encode(self, texts: pa.Array, starts: bool = False) -> Iterator[np.ndarray]:
        """For every text in turn, its ids (or with ``starts`` the position of each token's first character)."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        for at, to in slices(texts):
            part = texts.slice(at, to - at)
            whole = pc.match_substring_regex(part, UNCUTTABLE).to_numpy(zero_copy_only=False)
            cut = self._cut(part.filter(pa.array(~whole)), starts)
            uncut = self._encode(part.filter(pa.array(whole)).to_pylist(), starts)
            for one in whole:
                yield np.frombuffer(next(uncut), dtype="<u4") if one else next(cut)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a file, kept with its cache between the tasks of one worker."""
    return TextEncoder(path)
