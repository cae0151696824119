"""Byte-level BPE encoders that remember the words they have seen.

The split pattern of these tokenizers never matches across a place where a space follows
anything but white space, so a text cut there can be encoded part by part. Corpora repeat
their words, so looking most parts up in a table is several times faster than merging bytes
for each of them again. A column of texts is cut as a whole, so each different part of it is
looked up once.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import string
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: Unicode white space, as the split pattern's ``\s`` has it.
WHITE_SPACE = frozenset(
    map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A word of Latin letters and what follows it up to the next space. The pattern never
#: matches across the place between the two either.
WORD_AND_REST = re.compile(r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+)([!-/:-@\[-`{-~\n].*)", re.DOTALL)

REMEMBERED_PARTS = 1_000_000
LONGEST_PART = 100
#: Bytes of text that are cut at once, which bounds the memory for a column of short texts.
COLUMN_BYTES = 1 << 22

SOLID, LATIN = 1, 2


def _character_kinds() -> np.ndarray:
    """Kind of a character by the last two bytes up to its end: ``LATIN`` for a Latin letter, 0 for
    white space and for the few others that end like it, ``SOLID`` for the rest."""
    kinds = np.full((256, 256), SOLID, np.uint8)
    latin = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
    for kind, characters in ((LATIN, latin), (0, WHITE_SPACE)):
        for character in characters:
            *lead, last = character.encode()
            kinds[lead[-1] if lead else slice(None), last] = kind
    return kinds.ravel()


def _needed_before() -> np.ndarray:
    """Least kind of the character before a byte that makes a cut between the two safe, or 0."""
    needed = np.zeros(256, np.uint8)
    needed[list(string.punctuation.encode() + b"\n")] = LATIN
    needed[ord(" ")] = SOLID
    return needed


CHARACTER_KINDS, NEEDED_BEFORE = _character_kinds(), _needed_before()


def safe_cuts(text: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where the split pattern never matches across."""
    cuts = np.flatnonzero(NEEDED_BEFORE[text])
    cuts = cuts[np.searchsorted(cuts, 2) :]
    before = CHARACTER_KINDS[text[cuts - 2].astype(np.uint16) * 256 + text[cuts - 1]]
    return cuts[before >= NEEDED_BEFORE[text[cuts]]]


class PartEncoder:
    """Encodes texts into token ids (unsigned 32-bit), remembering their parts.

    ``encode_text`` is the tokenizer's own function; ``lengths`` holds the number of bytes of
    each token. At most ``REMEMBERED_PARTS`` parts are kept; others are encoded each time.
    """

    def __init__(self, encode_text: Callable[[str], list[int]], lengths: list[int]):
        self._encode_text = encode_text
        self.lengths = np.array(lengths)
        self._known: dict[str, bytes] = {}
        self._known_rests: dict[str, bytes] = {}
        self._known_pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``."""
        first, *parts = text.split(" ")
        known = self._known
        new = {part for part in parts if part not in known}
        # white space before a space makes the cut between them unsafe
        if first[-1:] in WHITE_SPACE or any(not part or part[-1] in WHITE_SPACE for part in new):
            return self._whole(text)
        found = self._learn(new) if new else {}
        ids = [found[part] if part in found else known[part] for part in parts]
        return np.frombuffer(b"".join([self._whole(first).tobytes(), *ids]), dtype="<u4")

    def encode_column(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each of ``texts``, in order; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        start = 0
        while start < len(texts):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + COLUMN_BYTES, side="right")))
            ids, edges = self._encode_slice(texts.slice(start, stop - start))
            yield from map(ids.__getitem__, map(slice, edges[:-1], edges[1:]))
            start = stop

    def _encode_slice(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, list[int]]:
        """Ids of all ``texts`` in one array, and where each text begins in it and the last ends."""
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        cuts = safe_cuts(np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]) + bounds[0]
        edges = np.sort(np.concatenate([bounds, cuts]), kind="stable")
        pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), data).dictionary_encode()
        found = pa.array(self._encode_pieces(pieces.dictionary.to_pylist()), pa.large_binary())
        _, ends, ids = found.take(pieces.indices).buffers()
        starts = np.frombuffer(ends, np.int64)[np.searchsorted(edges, bounds)] // 4
        return np.frombuffer(ids or b"", "<u4"), starts.tolist()

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of different pieces of text between safe cuts."""
        new = [piece for piece in pieces if piece not in self._known_pieces]
        words = [piece[1:] for piece in new if piece[:1] == " " and piece[-1] not in WHITE_SPACE]
        found = {" " + word: ids for word, ids in self._encode_words(words).items()}
        found.update((piece, self._whole(piece).tobytes()) for piece in new if piece not in found)
        ids = [found[piece] if piece in found else self._known_pieces[piece] for piece in pieces]
        short = (item for item in found.items() if len(item[0]) <= LONGEST_PART)
        self._known_pieces.update(islice(short, max(REMEMBERED_PARTS - len(self._known_pieces), 0)))
        return ids

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._encode_text(text), dtype="<u4")

    def _learn(self, new: set[str]) -> dict[str, bytes]:
        """Ids of parts that are not known yet, each with a space before it."""
        split = {part: m.groups() for part in new if (m := WORD_AND_REST.fullmatch(part))}
        words = {word for word, _ in split.values()} | (new - split.keys())
        found = self._encode_words([word for word in words if word not in self._known])
        for part, (word, rest) in split.items():
            ids = found[word] if word in found else self._known[word]
            found[part] = ids + self._rest(rest)
        if len(self._known) < REMEMBERED_PARTS:
            self._known.update((part, ids) for part, ids in found.items() if len(part) <= LONGEST_PART)
        return found

    def _rest(self, rest: str) -> bytes:
        if rest not in self._known_rests:
            ids = self._whole(rest).tobytes()
            if len(rest) > 3:
                return ids
            self._known_rests[rest] = ids
        return self._known_rests[rest]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words that end in other than white space, encoded as one text."""
        ids = self._whole("".join(" " + word for word in words))
        ends = np.searchsorted(
            np.cumsum(self.lengths[ids]), np.cumsum([len(word.encode()) + 1 for word in words]), side="right"
        ).tolist()
        return {word: ids[a:b].tobytes() for word, a, b in zip(words, [0, *ends], ends)}


@functools.cache
def json_encoder(path: str) -> PartEncoder:
    """Encoder of a byte-level ``tokenizers`` JSON file; strings of special tokens are
    ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # the vocabulary writes each byte as one character
    lengths = [len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]
    return PartEncoder(
        lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, lengths
    )


@functools.cache
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each token id of a rank file."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


@functools.cache
def rank_encoder(path: str) -> PartEncoder:
    """Encoder of a ``tiktoken`` rank file, without special tokens."""
    encoding = tiktoken.Encoding(
        os.path.basename(path),
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={token: rank for rank, token in enumerate(token_bytes(path)) if token},
        special_tokens={},
    )
    return PartEncoder(encoding.encode_ordinary, list(map(len, token_bytes(path))))


def tokenizer_file(name: str) -> str:
    """Path of tokenizer file ``name``, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
