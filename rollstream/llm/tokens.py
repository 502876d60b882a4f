"""Token ids of whole texts, as the ``tokenizers`` library gives them."""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from functools import lru_cache

#: The split pattern of byte-level BPE files whose pre-tokeniser uses its own.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode versions differ between regular-expression libraries, so only texts
#: of Latin letters and common signs take the fast path.
UNUSUAL = re.compile("[^\t\n\r -~¡-ɏ‐-‧€]")
USUAL_BYTES = bytes(b for b in range(256) if not UNUSUAL.match(chr(b)))
#: Where white space is more than one space or line end between two words.
GAPS = ("  ", "\n ", " \n", "\n\n", "\t", "\r")
#: Words whose ids one Python worker keeps; frequent words come early.
MEMO_WORDS = 250_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_alphabet() -> dict[str, int]:
    """Character that stands for each byte in a byte-level vocabulary: itself
    if printable, else the next free one from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(other)}


class Encoder:
    """Encodes batches of texts.

    A plain byte-level BPE file is also loaded into ``tiktoken``, which gives
    the same ids several times faster.  Texts with special strings or unusual
    characters, and all texts for other kinds of files, go to ``tokenizers``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        self.exact.no_truncation()
        self.exact.no_padding()
        self.fast = None
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.added = [token["content"] for token in spec.get("added_tokens", [])]
        before = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        plain = spec["model"]["type"] == "BPE" and not spec.get("normalizer")
        if plain and before.items() <= (spec.get("pre_tokenizer") or {}).items():
            import tiktoken

            letters = _byte_alphabet()
            self.ranks = {
                bytes(letters[c] for c in token): n
                for token, n in spec["model"]["vocab"].items()
                if token not in self.added
            }
            self.fast = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
            self.memo = WordIds(self.fast)

    def usual(self, text: str) -> bool:
        """Whether the fast path gives the ids of this text."""
        if not self.fast or any(special in text for special in self.added):
            return False
        try:
            return not text.encode("latin-1").translate(None, USUAL_BYTES)
        except UnicodeEncodeError:
            return not UNUSUAL.search(text)

    def words(self, text: str) -> list[bytes]:
        """Ids of a usual text, word by word; no token crosses from one word
        to the next.  Each word comes with the space before it."""
        if any(gap in text for gap in GAPS) or not text:
            return [_packed(self.fast.encode_ordinary(text))]
        first, *rest = text.replace("\n", " \n").split(" ")
        return [_packed(self.fast.encode_ordinary(first)), *map(self.memo.__getitem__, rest)]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit numbers,
        without begin, end or added special tokens."""
        if self.usual(text):
            return b"".join(self.words(text))
        return _packed(self.exact.encode(text, add_special_tokens=False).ids)


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class WordIds(dict):
    """Word -> its ids, with the space before it unless it starts a line."""

    def __init__(self, bpe):
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():  # one piece, which needs no split
            ids = _packed(self.bpe._encode_single_piece(f" {word}".encode()))
        else:
            ids = _packed(self.bpe.encode_ordinary(word if word[:1] == "\n" else " " + word))
        if len(self) < MEMO_WORDS:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def encoder(path: str | None = None) -> Encoder:
    """The encoder of a tokenizer file, one for each Python worker."""
    return Encoder(path or default_tokenizer())
