"""Token ids of whole texts with a public tokenizer file.

The tokenizer never joins text across the start of a run of white space, so a
text is cut there and each distinct piece is encoded once per task; most pieces
are words seen before.  The ids are the same as for the text as a whole.  New
words that follow a single space are encoded many at a time and told apart by
the tokens that begin with a space.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

# Unicode's White_Space characters, which the tokenizer's own split pattern calls \s.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORD = re.compile(f" [^{SPACE}]")
CACHED_PIECES = 500_000
JOINED_PIECES = 200
END_ID = 0
BYTE_BPE = "byte_bpe_50k.json"


def tokenizer_path(name: str = BYTE_BPE) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids; remembers a bounded number of pieces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens_word[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True  # a space
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, as bytes (NULL: none)."""
        cut = [PIECES.findall(text or "") for text in texts]
        if len(self.known) > CACHED_PIECES:  # pieces in use come back from ``earlier``
            self.earlier, self.known = self.known, {}
        missing = set(chain.from_iterable(cut)).difference(self.known)
        self.known |= {piece: self.earlier[piece] for piece in missing & self.earlier.keys()}
        self._learn([piece for piece in missing if piece not in self.known])
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, dtype="<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        words, alone = [], []
        for piece in pieces:
            (words if WORD.match(piece) else alone).append(piece)
        groups = [words[i : i + JOINED_PIECES] for i in range(0, len(words), JOINED_PIECES)]
        for group, ids in zip(groups, self._ids(["".join(group) for group in groups])):
            starts = np.flatnonzero(self.opens_word[ids])
            if len(starts) == len(group) and starts[0] == 0:
                data, places = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
                self.known |= {piece: data[start:end] for piece, start, end in zip(group, places, places[1:])}
            else:
                alone += group
        self.known |= {piece: ids.tobytes() for piece, ids in zip(alone, self._ids(alone))}


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this worker process; its known pieces serve later tasks too."""
    return Encoder(path)
