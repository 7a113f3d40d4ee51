"""Encode blocks of texts with the tokenizers library, optionally caching the ids of each word."""

import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from yearweave.llm import blocks

# The printable characters of the Latin scripts.
_LATIN_CHARS = [chr(code) for code in range(0x21, 0x250)]


def drops_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether a sample text gets the same ids when encoded whole and word by word."""
    sample = " It's two\twords,\r\n or  3.5 of them "
    text_encoding, *word_encodings = (
        tokenizer.encode(s, add_special_tokens=False) for s in (sample, *sample.split())
    )
    return text_encoding.ids == [
        token_id for encoding in word_encodings for token_id in encoding.ids
    ]


class TextEncoder:
    """Encodes blocks of texts into a flat array of token ids.

    With `by_word`, results are cached per word. Most cache misses consist only of letters and at
    most one trailing punctuation mark. These take a fast path: each letter's normalized form is
    precomputed and the tokenizer's model is called directly, which takes a third of the time of
    the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int, by_word: bool):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._end_id = end_id
        self._type = "H" if max(tokenizer.get_vocab_size() - 1, end_id) < 2**16 else "I"
        self._cache = None
        if by_word:
            self._learn_plain_words()
            self._cache = blocks.WordCache(self._encode_word, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text, including the end id."""
        if self._cache:
            words = blocks.split_words(texts)
            encoded_words = self._cache.results(words.vocabulary)
            data, offsets = blocks.flatten_to_bytes(encoded_words.take(words.codes))
            offsets = offsets[words.bounds]
        else:
            encoded_texts = map(self._encode_text, blocks.as_list(texts))
            data, offsets = blocks.flatten_to_bytes(
                pa.array(encoded_texts, pa.large_binary())
            )
        ids = data.view(self._type)
        bounds = offsets // ids.itemsize
        return np.insert(ids, bounds[1:], self._end_id), np.diff(bounds) + 1

    def _encode_text(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array(self._type, ids).tobytes()

    def _encode_word(self, word: str) -> bytes:
        if not (match := self._plain_word(word)):
            return self._encode_text(word)
        letters, punctuation = match.groups()
        tokens = self._model.tokenize(letters.translate(self._spellings))
        return (
            array(self._type, [token.id for token in tokens]).tobytes()
            + self._marks[punctuation]
        )

    def _learn_plain_words(self) -> None:
        """Set up the fast path: find letters that stay in a word and punctuation that is split off."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_first_chars = {token.content[0].lower() for token in added_tokens}
        splits = {
            c: self._pieces(f"a{c}a")
            for c in _LATIN_CHARS
            if c.lower() not in added_first_chars
        }
        word_chars = {
            c: pieces[0]
            for c, pieces in splits.items()
            if c.isalpha() and len(pieces) == 1
        }
        normalized = {
            c: piece[1:-1]
            for c, piece in word_chars.items()
            if re.fullmatch("a.+a", piece)
        }
        punctuation = [
            c
            for c, pieces in splits.items()
            if len(pieces) == 3 and pieces[::2] == ["a", "a"]
        ]
        self._spellings = str.maketrans(normalized)
        self._marks = {char: self._encode_text(char) for char in ("", *punctuation)}
        # The space only keeps the regex character classes non-empty; words never contain one.
        letter_class, punctuation_class = (
            re.escape("".join([" ", *chars])) for chars in (normalized, punctuation)
        )
        self._plain_word = re.compile(
            f"([{letter_class}]+)([{punctuation_class}]?)"
        ).fullmatch

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [p for p, _ in pre_tokenizer.pre_tokenize_str(text)]
        )
