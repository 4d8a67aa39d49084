"""Token counts under a unigram model, with the forward scores of shared prefixes computed once.

The best segmentation of a word is found from left to right: the score of a
prefix is the best over the pieces that end it.  Words that begin alike share
those scores, so distinct words are put in a trie, and a node's score and
token count are computed when the node is made.  A word's count stands at its
last node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from ratingscope.llm.pieces import SEGMENT, SPACE, Vocabulary, read_vocabulary

MOST_NODES = 1_500_000      # of a worker's trie, which then starts anew
TOKEN_BITS = 32


def _score(cost: float, tokens: int) -> int:
    """One number that orders segmentations by cost, in millionths, then by tokens, and adds up both."""
    return (round(cost * 1e6) << TOKEN_BITS) + tokens


class PrefixTrie:
    """Counts tokens of words.  ``costs`` gives each piece's negative log-probability.

    A character that is no piece costs ``byte_cost`` and one token for each of its
    UTF-8 bytes.  Of equally likely segmentations the one with fewer tokens counts.
    """

    def __init__(self, costs: dict[str, float], byte_cost: float):
        self.byte_score = _score(byte_cost, 1)
        # Every ending of a piece, with its score if it is a piece itself.
        self.endings = ({piece[at:]: None for piece in costs for at in range(len(piece))}
                        | {piece: _score(cost, 1) for piece, cost in costs.items()})
        self.clear()

    def clear(self) -> None:
        self.nodes: dict[int, int] = {}
        self.best = [0]
        self.counts: dict[str, int] = {}

    def _extend(self, word: str, end: int, path: list[int]) -> int:
        """The least score of the first ``end`` characters; ``path`` holds the nodes of all shorter prefixes."""
        best, endings, least = self.best, self.endings, None
        for start in range(end - 1, -1, -1):
            ending = word[start:end]
            if ending not in endings:
                break
            score = endings[ending]
            if score is not None:
                score += best[path[start]]
                if least is None or score < least:
                    least = score
        last = word[end - 1]
        if endings.get(last) is None:
            score = best[path[end - 1]] + len(last.encode()) * self.byte_score
            if least is None or score < least:
                least = score
        return least

    def count(self, word: str) -> int:
        """Tokens in the likeliest segmentation of ``word``."""
        found = self.counts.get(word)
        if found is None:
            if len(self.best) > MOST_NODES:
                self.clear()
            path = [0]
            for end, character in enumerate(word, 1):
                key = path[-1] << 21 | ord(character)
                node = self.nodes.get(key)
                if node is None:
                    self.best.append(self._extend(word, end, path))
                    node = self.nodes[key] = len(self.best) - 1
                path.append(node)
            found = self.counts[word] = self.best[path[-1]] & (1 << TOKEN_BITS) - 1
        return found


def rank_costs(vocabulary: Vocabulary) -> tuple[dict[str, float], float]:
    """Costs of a vocabulary's pieces by Zipf's law over their ranks, and of a byte as its rarest piece."""
    first = vocabulary.first_byte + 256
    ranked = vocabulary.pieces[first:]
    total = math.log(sum(1 / (rank + 2.7) for rank in range(len(ranked))))
    costs = {piece: math.log(rank + 2.7) + total for rank, piece in enumerate(ranked)}
    return costs, max(costs.values(), default=1.0)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: (doc_id, n_words, n_tokens) of its whole text; none for null and empty texts."""
    model = docs.sparkSession.sparkContext.broadcast(rank_costs(read_vocabulary(model_file)))

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = PrefixTrie(*model.value)
        for rows in batches:
            words = [SEGMENT.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_words": [len(w) for w in words],
                                "n_tokens": [sum(map(trie.count, w)) for w in words]})

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n_words long, n_tokens long")
