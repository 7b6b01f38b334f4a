"""Order-preserving packing of documents into training sequences.

The documents of a partition form one stream of tokens, cut into windows of at most `context` tokens. A window may
end at a document's end for free, at a sentence's end for a small charge and elsewhere (every few tokens) for a larger
one; tokens missing to a full window are charged one each. Dynamic programming finds the cuts of least total charge.
Since padding is linear in the window's length, the best start of a window is the minimum of one value over the last
`context` tokens, which a monotone queue gives in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.language import decoded
from freightlens.llm.tokens import encode, encoder, read_vocabulary

#: Charges in tokens of padding.
SENTENCE_CUT = 2
WORD_CUT = 8
#: Distance of the cuts allowed within a sentence.
STEP = 8
#: Tokens planned at a time.
BLOCK = 1 << 18
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def cuts(charge: np.ndarray, context: int, last: bool) -> list[int]:
    """Ends of the windows over a stream; `charge[p]` is the charge of a cut before token p, negative where not allowed.

    Unless it is the `last` block, the stream goes on: the cuts then end somewhere in the last `context` tokens.
    """
    places = np.flatnonzero(charge >= 0)
    at, due = places.tolist(), charge[places].tolist()
    back, value = [0] * len(at), [0] * len(at)  # value: least charge so far, plus the place
    queue = deque([0])
    for j in range(1, len(at)):
        while at[queue[0]] < at[j] - context:
            queue.popleft()
        back[j] = queue[0]
        value[j] = value[queue[0]] + context + due[j]
        while queue and value[queue[-1]] >= value[j]:
            queue.pop()
        queue.append(j)
    j, found = len(at) - 1 if last else queue[0], []
    while j > 0:
        found.append(at[j])
        j = back[j]
    return found[::-1]


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None, context: int = 1024,
         end_id: int = 0) -> DataFrame:
    """Pieces of documents in packed sequences: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    Each document's tokens are followed by `end_id`; a NULL text counts as empty, so it has that token alone. start is
    the piece's place in its document, offset that in its sequence, ids its tokens as little-endian unsigned 32-bit
    numbers. Every token lies in exactly one piece and the order of documents within a partition is kept. Repeated
    rows are packed each for itself; an empty table gives no pieces.
    """
    held = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(held.value)
        ends = np.array([coder.decode_single_token_bytes(i).rstrip(b"\"')").endswith((b".", b"!", b"?", b"\n")) if i < coder.n_vocab else False
                         for i in range(coder.n_vocab)])
        sequence = (TaskContext.get().partitionId() << 33) - 1
        waiting: list[tuple[int | None, np.ndarray, int]] = []  # document, its tokens, how many are already placed

        def place(last: bool) -> pa.RecordBatch:
            nonlocal waiting, sequence
            stream = np.concatenate([ids[done:] for _, ids, done in waiting])
            charge = np.full(len(stream) + 1, -1, np.int64)
            charge[::STEP] = WORD_CUT
            charge[1:][ends[stream]] = SENTENCE_CUT
            charge[np.cumsum([len(ids) - done for _, ids, done in waiting])] = 0
            charge[0] = 0
            rows, left, start = [], deque(waiting), 0
            for end in cuts(charge, context, last):
                sequence, offset = sequence + 1, 0
                while offset < end - start:
                    doc, ids, done = left.popleft()
                    n = min(len(ids) - done, end - start - offset)
                    rows.append((doc, done, n, len(ids), sequence, offset, ids[done:done + n].tobytes()))
                    offset += n
                    if done + n < len(ids):
                        left.appendleft((doc, ids, done + n))
                start = end
            waiting = list(left)
            names = [part.split()[0] for part in SCHEMA.split(", ")]
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

        size = 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(coder, decoded(value.as_py())), np.uint32(end_id)).astype("<u4")
                waiting.append((doc, ids, 0))
                size += len(ids)
                if size >= BLOCK:
                    yield place(last=False)
                    size = sum(len(ids) - done for _, ids, done in waiting)
        if waiting:
            yield place(last=True)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, SCHEMA)
