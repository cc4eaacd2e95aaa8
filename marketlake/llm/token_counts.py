"""Token counts under a unigram piece model, with the work shared in a trie.

A text is cut at white space into pre-tokens.  The best segmentation of a
pre-token is found by dynamic programming from left to right, so its scores up
to some character depend on that prefix alone.  Distinct pre-tokens are inserted
in a trie whose nodes hold the best score and piece count of their prefix:
each shared prefix is scored once, and the last node of a pre-token has its
token count.  Each task has its own trie, so nothing is shuffled.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

#: Stands for the white space before a pre-token.
WORD_START = "▁"
#: A task starts a new trie beyond so many nodes, which bounds its memory.
MAX_NODES = 1_000_000


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of the pieces in a sentencepiece model file.

    The file lists pieces from frequent to rare without probabilities, so they
    are set by Zipf's law from a piece's place in that list.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (k + 2) for k in range(len(pieces))))
    return {piece: -math.log(k + 2) - total for k, piece in enumerate(pieces)}


class PieceTrie:
    """Best scores and token counts of all prefixes inserted so far.

    A character without a piece counts as its UTF-8 bytes, each with a score
    below that of every piece.  Equal scores go to the segmentation with fewer
    tokens.
    """

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10
        self.clear()

    def clear(self) -> None:
        self.next: dict[tuple[int, str], int] = {}
        self.best, self.count = array("d", [0.0]), array("l", [0])

    def tokens(self, word: str) -> int:
        """Insert ``word`` and return its number of tokens."""
        node, path = 0, [0]
        for i, char in enumerate(word, 1):
            child = self.next.get((node, char))
            if child is None:
                child = self._grow(node, char, word, i, path)
            node = child
            path.append(node)
        return self.count[node]

    def _grow(self, node: int, char: str, word: str, i: int, path: list[int]) -> int:
        best, count, scores = self.best, self.count, self.scores
        top, fewest = -math.inf, 0
        for start in range(max(0, i - self.longest), i):
            score = scores.get(word[start:i])
            if score is not None:
                score += best[path[start]]
                tokens = count[path[start]] + 1
                if score > top or score == top and tokens < fewest:
                    top, fewest = score, tokens
        if char not in scores:
            size = len(char.encode("utf-8", "replace"))
            score, tokens = best[path[i - 1]] + size * self.byte_score, count[path[i - 1]] + size
            if score > top or score == top and tokens < fewest:
                top, fewest = score, tokens
        best.append(top)
        count.append(fewest)
        self.next[node, char] = len(best) - 1
        return len(best) - 1


def token_counts(docs: DataFrame, scores: Mapping[str, float], max_nodes: int = MAX_NODES) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row; null and empty texts have none of either."""
    shared = docs.sparkSession.sparkContext.broadcast(dict(scores))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(shared.value)
        known: dict[str, int] = {}
        for batch in batches:
            words, tokens = [], []
            for value in batch.column(1):
                split = (value.as_py() or "").split()
                for word in sorted(set(split).difference(known)):
                    known[word] = trie.tokens(WORD_START + word)
                words.append(len(split))
                tokens.append(sum(map(known.__getitem__, split)))
                if len(trie.best) > max_nodes:
                    trie.clear()
                    known.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
