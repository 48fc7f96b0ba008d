"""Token ids of many texts at once, with a ``tokenizers`` vocabulary file.

Words repeat far more often than texts do. Texts are therefore cut where the tokenizer cuts
anyway, around words; each distinct piece is encoded once, and the ids are put back together as
arrays. Vocabularies whose cuts aren't known to fall there get whole texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from incumbency.llm.word_arrays import text_bytes

# bytes that may start a white-space character: ASCII ones and the first bytes of the others
MAYBE_SPACE = np.zeros(256, bool)
MAYBE_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK = np.zeros(256, bool)  # ASCII that is no letter, digit or space
MARK[[x for x in range(0x21, 0x7F) if not chr(x).isalnum()]] = True
SLICE = 20_000
MOST_PIECES = 1_500_000
# the arrays over the pieces of a text are some 15 times its size, so texts are taken in parts
PART_BYTES = 3_000_000


def _word_cuts(data: np.ndarray) -> np.ndarray:
    """Where a piece may start: before a space and a word, after a word, after a single line end.

    None of these places lies inside a match of the tokenizers' word patterns, and none changes
    what the patterns see of a run of white space.
    """
    cut = np.zeros(len(data) + 1, bool)
    now, after = data[1:-1], data[2:]
    cut[1:-2] = (now == 0x20) & ~MAYBE_SPACE[after]
    cut[1:-2] |= LETTER[data[:-2]] & (MARK[now] | (now == 0x0A))
    cut[2:-1] |= MARK[data[:-2]] & (now == 0x0A) & LETTER[after]
    return cut


def _inside(data: np.ndarray, strings: list[bytes]) -> Iterator[slice]:
    """The places inside each occurrence of one of ``strings``."""
    text = data.tobytes()
    for string in strings:
        at = text.find(string)
        while at >= 0:
            yield slice(at + 1, at + len(string))
            at = text.find(string, at + 1)


def default_vocabulary(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def _tokenizer(path: str):
    """The tokenizer, whether a space before a word always starts a new piece for it, and its control
    strings, which have one id each also inside a text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    kind = json.loads(tokenizer.to_str())["pre_tokenizer"] or {}
    steps = kind.get("pretokenizers", [kind])
    words = (steps[0].get("type") == "ByteLevel" and steps[0].get("use_regex")
             and not steps[0].get("add_prefix_space")) or (
        steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed"
        and steps[0].get("invert") and r"[^\s" in steps[0]["pattern"].get("Regex", ""))
    control = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
    return tokenizer, bool(words), control


class _Pieces:
    """Ids of the pieces a Python worker has met so far, up to ``MOST_PIECES``."""

    def __init__(self) -> None:
        self.text = pa.array([], pa.large_binary())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def add(self, new: pa.Array, tokenizer) -> None:
        ids, sizes = [self.ids], [self.sizes]
        for at in range(0, len(new), SLICE):
            texts = new.slice(at, SLICE).cast(pa.large_string()).to_pylist()
            found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        self.text = pa.concat_arrays([self.text, new])
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)


_known: dict[str, _Pieces] = {}


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids end to end (uint32) and the n + 1 offsets of the texts; null as empty."""
    read = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)), dtype=np.int64)
    starts = [0, *(np.flatnonzero(np.diff(read // PART_BYTES)) + 1), len(texts)]
    parts = [_encode_part(texts.slice(s, e - s), path) for s, e in pairwise(starts)]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
    return np.concatenate([ids for ids, _ in parts]), np.concatenate([[0], np.cumsum(sizes)])


def _encode_part(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    tokenizer, words, control = _tokenizer(path)
    data, offsets = text_bytes(texts)
    cut = _word_cuts(data) if words and len(data) > 2 else np.zeros(len(data) + 1, bool)
    for inner in _inside(data, control):
        cut[inner] = False
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                   [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
    known = _known.get(path)
    if known is None or len(known.text) > MOST_PIECES:
        known = _known[path] = _Pieces()
    distinct = pieces.dictionary
    place = pc.index_in(distinct, value_set=known.text)
    known.add(distinct.filter(place.is_null()), tokenizer)
    fresh = np.cumsum(np.asarray(place.is_null())) - 1 + len(known.text) - place.null_count
    place = np.where(np.asarray(place.is_null()), fresh, np.asarray(place.fill_null(0)))
    number = place[pieces.indices.to_numpy()]
    length = known.sizes[number]
    ends = np.cumsum(length)
    source = (np.cumsum(known.sizes) - known.sizes)[number] - (ends - length)
    ids = known.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(source, length)]
    return ids, np.concatenate([[0], ends])[np.searchsorted(bounds, offsets)]


def large_batches(batches: Iterator[pa.RecordBatch], most_bytes: int = 24_000_000) -> Iterator[pa.Table]:
    """The batches in groups of about ``most_bytes``: more texts share more words."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, len(batch), 2000):
            held.append(batch.slice(at, 2000))
            size += held[-1].get_total_buffer_size() if at == 0 and len(batch) <= 2000 else held[-1].nbytes
            if size >= most_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)
