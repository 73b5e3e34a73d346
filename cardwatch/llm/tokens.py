"""Token ids of whole texts, with each distinct chunk between spaces encoded once per task."""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

#: Longest chunk, in characters, whose ids are remembered, and the memory that a worker may use for them.
CHUNK_CHARS = 40
CHUNK_BYTES = 40_000_000
#: Bytes of a dictionary entry beside the characters of the chunk and its ids.
ENTRY_BYTES = 200
#: Start of special tokens, which count only as they are written. Texts that have it are encoded whole.
SPECIAL = b"<|"
#: How a tokenizer must prepare texts for chunks to be encoded alone.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
SPLITTER = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Marks at the end of a word are encoded apart from it.
MARK = re.compile(r"(?<=[a-z0-9ß-öø-ÿ])([.,:;!?#$%&*]+)(?=[ \n]|$)")
#: Words that the tokenizer's normaliser and splitter leave as they are.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
#: Byte-level vocabularies spell the bytes that print in Latin-1 as that character, the others from U+0100 on.
UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
SPELLING = {b: 256 + n for n, b in enumerate(UNPRINTED)}


class ChunkIds(dict):
    """Ids of chunks, each encoded when first asked for.

    One call per chunk keeps the tokenizer in this thread: its batch calls start
    threads of their own, which compete with the other tasks of the executor.
    Plain words go straight to the tokenizer's model. When half of the memory is
    full, its chunks are set aside; those asked for again come back, and the
    others are forgotten at the next such time.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.aside: dict[str, bytes] = {}
        self.used = 0

    def __missing__(self, chunk: str) -> bytes:
        ids = self.aside.get(chunk)
        if ids is None:
            if PLAIN_WORD.fullmatch(chunk):
                spelt = chunk if chunk.isascii() else chunk.encode().decode("latin-1").translate(SPELLING)
                found = [t.id for t in self.model.tokenize(spelt)]
            else:
                found = self.tokenizer.encode(chunk, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(chunk) <= CHUNK_CHARS:
            self.used += len(chunk) + len(ids) + ENTRY_BYTES
            if self.used > CHUNK_BYTES // 2:
                self.aside = dict(self)
                self.clear()
                self.used = 0
            self[chunk] = ids
        return ids


def splits_words(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer drops white space, folds case and splits words from marks, as chunks need."""
    settings = json.loads(tokenizer.to_str())
    folds = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
    splits = (settings["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    return folds == NORMALIZERS and splits[0].get("pattern") == {"Regex": SPLITTER}


class WordTokenizer:
    """Ids of a tokenizer, as little-endian unsigned 32-bit bytes.

    Byte-level tokenizers that drop white space, fold case, and split words from
    marks encode what stands between two spaces alone, so the ids of a
    text are those of its chunks in a row. Chunks are told apart after
    lower-casing A-Z and splitting off their last marks, which leaves fewer.
    Other tokenizers encode each text whole.
    """

    def __init__(self, path: str):
        self.known = ChunkIds(path)
        self.by_chunk = splits_words(self.known.tokenizer)

    def encode(self, text: bytes) -> bytes:
        if SPECIAL in text or not self.by_chunk:
            ids = self.known.tokenizer.encode(text.decode(), add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        chunks = MARK.sub(r" \1", text.lower().decode()).replace("\n", " ").split(" ")
        return b"".join(map(self.known.__getitem__, chunks))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per worker process."""
    return WordTokenizer(path)
