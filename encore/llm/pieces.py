"""Encode texts with a SentencePiece BPE model, and decode them, by a weighted transducer.

The normaliser, the pieces and byte fallback are compiled into one transducer. Its arcs read characters
of the text as it is (a space is read as the mark U+2581, and one is read before the text), and at
the end of a piece it writes the piece's id and goes back to the start. Composed with a text, a state
is a position and the piece written last. The step from one piece to the next weighs nothing if merging
both by the model's priorities leaves them as they are, and infinitely much otherwise. In the tropical
semiring the shortest path through the text then is the segmentation that merging the whole text by
priorities gives. Each position has one state of finite weight, so a text takes one pass.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import read_table, tokenizer_path

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Memory of a worker: common stretches with their ids, and steps between pieces (about 50 MB in all).
KNOWN_STRETCHES = 150_000
KNOWN_STEPS = 200_000
LONGEST_KNOWN = 32
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class _Stretches(dict):
    """Ids of stretches seen before; emptied when full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, stretch: str) -> bytes:
        ids = self.encode(stretch)
        if len(stretch) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_STRETCHES:
                self.clear()
            self[stretch] = ids
        return ids


class PieceTransducer:
    """A compiled model: pieces as (text, priority, kind), and whether a space precedes each text."""

    def __init__(self, pieces: list[tuple[str, float, int]], prefix: bool = True):
        self.pieces = pieces
        self.prefix = prefix
        self.ids = {p: i for i, (p, _, kind) in enumerate(pieces) if kind == NORMAL}
        self.unknown = next((i for i, p in enumerate(pieces) if p[2] == UNKNOWN), 0)
        self.bytes = {int(p[3:-1], 16): i for i, (p, _, kind) in enumerate(pieces) if kind == BYTE}
        self.surface = [bytes([int(p[3:-1], 16)]) if kind == BYTE else b"" if kind == CONTROL
                        else " ⁇ ".encode() if kind == UNKNOWN else p.replace(SPACE, " ").encode()
                        for p, _, kind in pieces]
        self.arcs, self.writes = self._compile()
        self.borders: dict[str, tuple[list, list]] = {}
        self.steps: dict[tuple[str, str], bool] = {}
        self.known = _Stretches(self.encode_stretch)
        self.stretches = re.compile(self._borders())

    def _compile(self) -> tuple[list[dict[str, int]], list[str | None]]:
        """Arcs of each state by the character they read, and the piece that a state writes."""
        arcs: list[dict[str, int]] = [{}]
        writes: list[str | None] = [None]
        for piece in self.ids:
            state = 0
            for character in piece:
                if character not in arcs[state]:
                    arcs[state][character] = len(arcs)
                    arcs.append({})
                    writes.append(None)
                state = arcs[state][character]
            writes[state] = piece
        for leaving in arcs:  # the normaliser
            if SPACE in leaving:
                leaving[" "] = leaving[SPACE]
        return arcs, writes

    @classmethod
    def load(cls, path: str) -> PieceTransducer:
        """Compile the model in a file. Only BPE models with an identity normaliser are known."""
        from sentencepiece import sentencepiece_model_pb2 as model_file

        model = model_file.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != model.trainer_spec.BPE or rules.precompiled_charsmap \
                or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError(f"{path}: not a BPE model that keeps characters and spaces as they are")
        return cls([(p.piece, p.score, p.type) for p in model.pieces], rules.add_dummy_prefix)

    def _borders(self) -> str:
        """A pattern for stretches that no piece reaches beyond, which are encoded apart."""
        line = "" if any("\n" in p and len(p) > 1 for p in self.ids) else "\n"
        words, marks = rf"[^\W_{SPACE}]", rf"(?:[^\w {SPACE}{line}]|_)"
        odd = "".join({pair[0] for p in self.ids for pair in re.findall(words + marks, p)})
        words, marks = rf"[^\W_{SPACE}{odd}]", rf"(?:[^\w {SPACE}{line}]|[_{odd}])"
        inner = re.compile(f"[^{SPACE}]{SPACE}|{words}{marks}|{marks}{words}")
        if any(inner.search(p) for p in self.ids):
            return "(?s).+"
        return rf"[ {SPACE}]*(?:{words}+|{marks}+)|[ {SPACE}]+" + (f"|{line}" if line else "")

    def _merges(self, piece: str) -> tuple[list[tuple[float, str]], list[tuple[float, str]]]:
        """How merging a piece's characters goes on, seen from its right and from its left border.

        Each entry holds the priority of the next merge and the part that lies at the border until then.
        """
        known = self.borders.get(piece)
        if known is None:
            parts, right, left = list(piece), [], []
            while True:
                options = [(self.priority(a + b), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
                best, at = max(options, default=(-math.inf, 0))
                right.append((best, parts[-1]))
                left.append((best, parts[0]))
                if best == -math.inf:
                    break
                parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
            known = right, left
            if len(piece) > 1:
                self.borders[piece] = known
        return known

    def priority(self, piece: str) -> float:
        at = self.ids.get(piece)
        return -math.inf if at is None else self.pieces[at][1]

    def free_step(self, before: str, after: str) -> bool:
        """Whether a piece may follow another: no merge across their border is ever the best one.

        Until such a merge, either side merges as it does alone. Of equal priorities the leftmost wins.
        """
        left, right = self._merges(before)[0], self._merges(after)[1]
        if len(left[-1][1]) < len(before) or len(right[-1][1]) < len(after):
            return False  # merging never makes this piece
        i = j = 0
        while True:
            across = self.priority(left[i][1] + right[j][1])
            if across > left[i][0] and across >= right[j][0]:
                return False
            if left[i][0] == right[j][0] == -math.inf:
                return True
            if left[i][0] >= right[j][0]:
                i += 1
            else:
                j += 1

    def shortest_path(self, stretch: str) -> list[str]:
        """Pieces on the shortest path through the transducer composed with a stretch."""
        size = len(stretch)
        last: list[str | None] = [None] * (size + 1)  # piece written last, where the weight is finite
        last[0] = ""
        arcs, writes, steps = self.arcs, self.writes, self.steps
        for start in range(size):
            before, state, end = last[start], 0, start
            while end < size and (state := arcs[state].get(stretch[end])) is not None:
                end += 1
                piece = writes[state]
                if piece is not None and last[end] is None:
                    step = before, piece
                    free = steps.get(step)
                    if free is None:
                        if len(steps) >= KNOWN_STEPS:
                            steps.clear()
                        free = steps[step] = self.free_step(before, piece) if before else self.makes(piece)
                    if free:
                        last[end] = piece
            if last[start + 1] is None:  # byte fallback reads a character that has no piece
                last[start + 1] = stretch[start]
        path, end = [], size
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def makes(self, piece: str) -> bool:
        """Whether merging a piece's characters gives the piece."""
        return self._merges(piece)[0][-1][1] == piece

    def encode_stretch(self, stretch: str) -> bytes:
        ids: list[int] = []
        for piece in self.shortest_path(stretch):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.replace(" ", SPACE).encode("utf-8", "surrogatepass")]
            else:
                ids.append(self.unknown)
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; common stretches are remembered, a bounded number of them."""
        if not text:
            return np.zeros(0, np.int32)
        found = self.stretches.findall(" " + text if self.prefix else text)
        return np.frombuffer(b"".join(map(self.known.__getitem__, found)), np.int32)

    def decode(self, ids) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def encode_documents(docs: DataFrame, model: PieceTransducer, decode: bool = False) -> DataFrame:
    """Add `ids` and `n_tokens` to docs and, if asked, `decoded`, read back from the ids.

    Null and empty texts have no ids and decode to an empty text. Columns of docs with these names
    are replaced.
    """
    # The vocabulary is broadcast; a worker compiles it once and keeps what it remembers between tasks.
    shared = docs.sparkSession.sparkContext.broadcast({"pieces": model.pieces, "prefix": model.prefix})
    added = "ids array<int>" + (", decoded string" if decode else "")

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if "model" not in shared.value:
            shared.value["model"] = PieceTransducer(**shared.value)
        model = shared.value["model"]
        for batch in texts:
            ids = [model.encode(t.as_py()) for t in batch]
            ends = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
            values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            columns = [pa.ListArray.from_arrays(pa.array(ends), pa.array(values))]
            if decode:
                columns.append(pa.array([model.decode(x.tolist()) for x in ids], pa.string()))
            yield pa.StructArray.from_arrays(columns, ["ids", "decoded"][:len(columns)])

    encoded = F.arrow_udf(run, f"struct<{added}>")
    names = ["ids", "n_tokens", "decoded"][:2 + decode]
    kept = [c for c in docs.columns if c.lower() not in names + ["_encoded"]]
    rows = docs.select(*kept, encoded("text").alias("_encoded"))
    return rows.select(*kept, "_encoded.ids", F.size("_encoded.ids").alias("n_tokens"),
                       *(["_encoded.decoded"] if decode else []))


def encoded_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Ids of every document, and the text that they decode to."""
    model = PieceTransducer.load(tokenizer_path(MODEL_FILE, folder))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_documents(docs, model, decode=True).drop("text")


__all__ = ["PieceTransducer", "encode_documents", "encoded_documents"]
