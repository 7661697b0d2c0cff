"""SentencePiece ids of giant documents under a unigram model, by a parallel max-plus scan.

A unigram model cuts a text into the pieces with the highest sum of scores, so a choice at its start may
depend on its end. Here a text is split into chunks anywhere. Each chunk yields a matrix: the best score for entering
it after `i` characters and leaving it `j` characters beyond its end, as pieces may reach across.
Matrices combine by maxima of sums, which tells where the best path crosses each boundary, and each
chunk is then traced back on its own.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.storage import Scratch

#: Characters in a chunk.
CHUNK = 65_536
#: What an unknown character costs beyond the least likely piece.
UNKNOWN_COST = 10.0


class UnigramPieces:
    """The pieces of a unigram model with their scores."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        self.pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in plain}
        self.begins = {p[:n] for p in self.pieces for n in range(1, len(p) + 1)}
        self.reach = max(map(len, self.pieces), default=1)
        self.unknown = min((s for _, s in self.pieces.values()), default=0.0) - UNKNOWN_COST

    def starting(self, text: str, at: int) -> Iterator[tuple[int, int, float]]:
        """(end, id, score) of the pieces that start here; a character that is no piece is unknown."""
        if text[at] not in self.pieces:
            yield at + 1, self.library.unk_id(), self.unknown
        for end in range(at + 1, min(at + self.reach, len(text)) + 1):
            if (part := text[at:end]) not in self.begins:
                return
            if part in self.pieces:
                yield end, *self.pieces[part]

    def transfer(self, text: str, own: int) -> np.ndarray:
        """Best score by characters skipped on entering and characters taken beyond the first `own`."""
        best = np.full((own + self.reach + 1, self.reach), -np.inf)
        skip = np.arange(min(self.reach, own + 1))
        best[skip, skip] = 0
        for at in range(own):
            for end, _, score in self.starting(text, at):
                np.maximum(best[end], best[at] + score, out=best[end])
        return best[own : own + self.reach].T

    def trace(self, text: str, own: int, enter: int, leave: int) -> list[int]:
        """Ids of the best path through a chunk between two given crossings."""
        best, back = {enter: 0.0}, {}
        for at in range(enter, own):
            if at in best:
                for end, piece, score in self.starting(text, at):
                    if end not in best or best[at] + score > best[end]:
                        best[end], back[end] = best[at] + score, (at, piece)
        ids, at = [], own + leave
        while at != enter:
            at, piece = back[at]
            ids.append(piece)
        return ids[::-1]


_LOADED: dict[str, UnigramPieces] = {}


def unigram_pieces(path: str) -> UnigramPieces:
    """The worker's copy of a model, loaded once."""
    if path not in _LOADED:
        _LOADED[path] = UnigramPieces(path)
    return _LOADED[path]


def crossings(matrices: np.ndarray) -> np.ndarray:
    """Where the best path crosses the boundaries of successive chunks: one more than there are chunks."""
    ahead = [np.where(np.arange(matrices.shape[1]) == 0, 0.0, -np.inf)]
    for m in matrices:
        ahead.append((ahead[-1][:, None] + m).max(0))
    at = [0]
    for score, m in zip(ahead[-2::-1], matrices[::-1]):
        at.append(int(np.argmax(score + m[:, at[-1]])))
    return np.array(at[::-1])


def encode_giant_texts(documents: DataFrame, model_path: str, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, ids) of every whole text under a unigram model without byte pieces, one row per input row.

    The ids are the library's, with one for each run of unknown characters. Where several ways to cut a text are equally good, another of them may be
    chosen. Null and empty texts have no ids; a null doc_id stays null; other columns are left out.
    """
    scratch = Scratch(documents.sparkSession, "best_paths")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = unigram_pieces(model_path)
        step = max(chunk, model.reach)
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
                text = model.library.normalize(text or "")
                for part, at in enumerate(range(0, max(len(text), 1), step)):
                    own, seen = min(step, len(text) - at), text[at : at + step + model.reach - 1]
                    matrix = model.transfer(seen, own).ravel()
                    yield pa.RecordBatch.from_pydict({"row": [row], "part": pa.array([part], pa.int32()), "own": pa.array([own], pa.int32()), "seen": [seen], "matrix": [matrix]})

    def route(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        matrices = np.array(table["matrix"].to_pylist())
        reach = int(matrices.shape[1] ** 0.5)
        at = crossings(matrices.reshape(-1, reach, reach)).astype(np.int32)
        return pa.table({"row": table["row"], "part": table["part"], "enter": at[:-1], "leave": at[1:]})

    def trace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = unigram_pieces(model_path)
        for batch in batches:
            ids = [model.trace(r["seen"], r["own"], r["enter"], r["leave"]) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("part"), pa.array(ids, pa.list_(pa.int32()))], names=["row", "part", "ids"])

    rows = scratch.save(documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "rows")
    chunks = scratch.save(rows.select("row", "text").mapInArrow(cut, "row long, part int, own int, seen string, matrix array<double>"), "chunks")
    routes = chunks.select("row", "part", "matrix").groupBy("row").applyInArrow(route, "row long, part int, enter int, leave int")
    traced = chunks.drop("matrix").join(routes, ["row", "part"]).mapInArrow(trace, "row long, part int, ids array<int>")
    whole = traced.groupBy("row").agg(F.flatten(F.array_sort(F.collect_list(F.struct("part", "ids"))).getField("ids")).alias("ids"))
    unknown = unigram_pieces(model_path).library.unk_id()
    one_a_run = F.filter("ids", lambda x, i: (x != unknown) | (i == 0) | (F.get("ids", i - 1) != unknown))
    return rows.select("doc_id", "row").join(whole, "row").select("doc_id", one_a_run.alias("ids"))
