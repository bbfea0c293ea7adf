"""Long words that simple rolling hashes mix up."""

import pyarrow as pa

from hedonic.llm.pieces import PieceEncoder
from hedonic.llm.text import hash_words


def test_patterned_long_words_stay_apart():
    # Thue-Morse words and their opposites: equal under any sum of powers modulo 2**64.
    word = "a"
    for _ in range(12):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    ids, bounds = PieceEncoder(lambda pieces: [list(p) for p in pieces])(pa.array([word, other, word]))
    assert [bytes(ids[a:b].tolist()).decode() for a, b in zip(bounds, bounds[1:])] == [word, other, word]
    hashes = hash_words(pa.array([word, other, word.upper()])).hashes
    assert hashes[0] != hashes[1] and hashes[0] == hashes[2]
