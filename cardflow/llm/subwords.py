"""SentencePiece encoding and decoding of whole documents with a given model.

A text is cut into marked words: spaces become marks that lead a word, and no
piece spans two of them. Each distinct word is encoded once. Sorted words are a
trie in depth-first order, and the forward table of a prefix serves all words that
begin with it. It holds the last piece of the prefix's best encoding: for unigram
models the best-scoring one (Viterbi), for merge models the only one that merging
leaves as it is, which follows from the pieces on both sides of each seam.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.words import small_batches, split_words

MARK = "▁"
#: Distinct words whose pieces a task keeps between batches.
KEPT_WORDS = 400_000
#: Pairs of pieces whose seam a task remembers.
KEPT_SEAMS = 2_000_000
#: Pieces are looked up by so many last characters of a prefix, of which a task remembers so many.
ENDING, KEPT_ENDINGS = 4, 500_000
#: Marked words: spaces lead a word, a line feed stands alone.
_UNITS = np.ones(256, dtype=np.uint8)
_UNITS[0x20], _UNITS[0x0A] = 2, 3
_NEVER = 1 << 60


class Pieces:
    """The pieces of a model and the forward tables of prefixes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        reader = SentencePieceProcessor(model_proto=model)
        ids = range(reader.get_piece_size())
        self.unknown = reader.unk_id()
        self.bytes = {int(reader.id_to_piece(i)[1:-1], 16): i for i in ids if reader.is_byte(i)}
        usable = [i for i in ids if not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i))]
        self.ids = {reader.id_to_piece(i): i for i in usable}
        self.score = {i: reader.get_score(i) for i in usable}
        self.merges = all(value == int(value) for value in self.score.values())  # ranks, not probabilities
        texts = [b""] * len(ids)
        for piece, i in self.ids.items():
            texts[i] = piece.replace(MARK, " ").encode()
        for value, i in self.bytes.items():
            texts[i] = bytes([value])
        self.texts = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.ends = np.cumsum([0, *map(len, texts)])
        self.names = {i: piece for piece, i in self.ids.items()}
        self.spines = {i: self._spines(piece) for piece, i in self.ids.items()} if self.merges else {}
        self.found = {piece: i for piece, i in self.ids.items() if not self.merges or self.spines[i]}
        sizes: dict[str, set[int]] = {}
        for piece in self.found:
            if len(piece) > ENDING:
                sizes.setdefault(piece[-ENDING:], set()).add(len(piece))
        self.sizes = {ending: sorted(found, reverse=True) for ending, found in sizes.items()}  # of longer pieces by their last characters
        self.endings: dict[str, list[tuple[int, int | None]]] = {}
        self.seams: dict[tuple[int, int], bool] = {}
        self.known: dict[bytes, np.ndarray] = {}

    def _rank(self, piece: str) -> float:
        """When merging makes this piece; single characters are there from the start."""
        found = self.ids.get(piece)
        return _NEVER if found is None else -self.score[found]

    def _spines(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """What stands at the left and right edge of a piece while merging builds it; None if it never does."""
        parts = list(piece)
        left, right = [(parts[0], 0)], [(parts[-1], 0)]
        while len(parts) > 1:
            rank, at = min((self._rank(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == _NEVER:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 1:
                right.append((parts[-1], rank))
        return left, right

    def _stable(self, before: int, after: int) -> bool:
        """True if merging the text of two pieces ends with just these two."""
        one, two, i, j = self.spines[before][1], self.spines[after][0], 0, 0
        while True:
            across = self._rank(one[i][0] + two[j][0])
            next_one = one[i + 1][1] if i + 1 < len(one) else _NEVER
            next_two = two[j + 1][1] if j + 1 < len(two) else _NEVER
            if across < next_one and across <= next_two and across != _NEVER:
                return False
            if next_one == next_two == _NEVER:
                return True
            if next_one <= next_two:
                i += 1
            else:
                j += 1

    def _ending(self, ending: str) -> list[tuple[int, int | None]]:
        """Sizes of the pieces that a prefix with these last characters may end with, longest first, and those known from them alone."""
        longer = [(size, None) for size in self.sizes.get(ending, [])]
        tails = [ending[at:] for at in range(len(ending))]
        return longer + [(len(tail), self.found[tail]) for tail in tails if tail in self.found]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The pieces of distinct words, in their order when sorted by character."""
        out, path = [], ""
        last, score = [-1], [0.0]  # by length of prefix: its last piece (-2: a character without one), its score
        found, endings, seams, merges = self.found, self.endings, self.seams, self.merges
        if len(seams) > KEPT_SEAMS:
            seams.clear()
        if len(endings) > KEPT_ENDINGS:
            endings.clear()
        for word in words:
            same = 0
            for a, b in zip(path, word, strict=False):
                if a != b:
                    break
                same += 1
            del last[same + 1 :], score[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                best, value = -2, -1e30
                ending = word[end - ENDING if end > ENDING else 0 : end]
                options = endings.get(ending)
                if options is None:
                    options = endings[ending] = self._ending(ending)
                for size, piece in options:
                    begin = end - size
                    if piece is None:
                        piece = found.get(word[begin:end]) if begin >= 0 else None
                        if piece is None:
                            continue
                    if not merges:
                        total = score[begin] + self.score[piece]
                        if total > value:
                            best, value = piece, total
                        continue
                    before = last[begin]
                    fits = before < 0 or seams.get((before, piece))
                    if fits is None:
                        fits = seams[before, piece] = self._stable(before, piece)
                    if fits:
                        best, value = piece, 0.0
                        break
                last.append(best)
                score.append(value if best >= 0 else score[end - 1] - 1e3)
            path = word
            pieces, end = [], len(word)
            while end:
                if last[end] >= 0:
                    pieces.append(last[end])
                    end -= len(self.names[last[end]])
                else:
                    end -= 1
                    pieces += [self.bytes.get(b, self.unknown) for b in reversed(word[end].encode())] if self.bytes else [self.unknown]
            out.append(pieces[::-1])
        return out

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Piece ids of each text."""
        texts = texts.fill_null("")
        spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        runs = split_words(spaced, _UNITS)
        kind = _UNITS[runs.data[runs.start]]
        # A run of spaces belongs to the word after it.
        text = runs.text_of()
        led = np.zeros(len(kind), dtype=bool)
        led[1:] = (kind[:-1] == 2) & (kind[1:] == 1) & (text[1:] == text[:-1])
        heads = np.flatnonzero(~led)
        runs.end = runs.end[np.append(heads[1:], len(kind))[: len(heads)] - 1]
        runs.start, text = runs.start[heads], text[heads]
        prints, first, of = np.unique(runs.fingerprints(), return_index=True, return_inverse=True)
        data, names = runs.data.tobytes(), prints.tolist()
        new = [
            (data[runs.start[i] : runs.end[i]].decode().replace(" ", MARK), name)
            for name, i in zip(names, first.tolist(), strict=True) if name not in self.known
        ]
        known = self.known
        if len(known) + len(new) > KEPT_WORDS:
            known = {name: known[name] for name in names if name in known}
        new.sort()
        known.update(zip([name for _, name in new], self.encode_words([word for word, _ in new]), strict=True))
        self.known = known
        pieces = [known[name] for name in names]
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.fromiter((p for word in pieces for p in word), np.int32, int(size.sum()))
        begin, count = (np.cumsum(size) - size)[of], size[of]
        at = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count - begin, count)
        total = np.bincount(text, weights=count, minlength=len(texts)).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(total)]).astype(np.int32)), pa.array(flat[at]))

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """The texts of lists of piece ids (null: empty), without the space put before each."""
        ids, sizes = pieces.flatten().to_numpy(), pieces.value_lengths().fill_null(0).to_numpy()
        begin, length = self.ends[ids], self.ends[ids + 1] - self.ends[ids]
        ends = np.cumsum(length)
        data = self.texts[np.arange(int(length.sum())) - np.repeat(ends - length - begin, length)].tobytes()
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        return pa.array([data[a + (data[a : a + 1] == b" ") : b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.string())


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def encoded(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: id, token_ids, n_tokens, and round_trip: whether decoding gives the text again.

    `model_path` names a SentencePiece model file that the driver can read. Null
    and empty texts have no tokens. Characters without a piece become bytes, or the
    unknown piece in models without bytes.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        pieces = _pieces(model.value)
        for batch in small_batches(batches, "text"):
            ids = pieces.encode(batch.column("text"))
            same = pc.equal(pieces.decode(ids), batch.column("text").fill_null("").cast(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids, ids.value_lengths(), same], ["id", "token_ids", "n_tokens", "round_trip"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, token_ids array<int>, n_tokens int, round_trip boolean").withColumnRenamed("id", id_col)


def decoded(tokens: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """Per row of `tokens`: id and the text of its piece ids; null and empty lists give an empty text."""
    with open(model_path, "rb") as file:
        model = tokens.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), _pieces(model.value).decode(batch.column("ids"))], ["id", "text"])

    kind = tokens.select(id_col).schema[0].dataType.simpleString()
    rows = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    return rows.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_col)
