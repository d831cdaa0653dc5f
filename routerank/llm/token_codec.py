"""Fast exact encoding with the ``tokenizers`` library, for BPE files that split at white space.

Such a tokenizer encodes each stretch between white space on its own, so a text's ids are the joined
ids of its pieces. Words recur: Arrow finds the different ones of some megabytes of text, each
worker remembers the words and pieces it has encoded, and the library gets only new ones. A Latin word goes
straight to the library's model, which takes a third of the time; other pieces go through the whole
tokenizer, many in one call.
When the memory is full, what the text at hand doesn't use is forgotten; this changes no result.
Added tokens such as ``<|endoftext|>`` cut across pieces, so a text that holds one is encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from routerank.llm.worker_memory import keep

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
MAX_REMEMBERED = 500_000
CHUNK_BYTES = 4 << 20
PIECES_AT_ONCE = 8192

# Unicode White_Space, which the tokenizers' patterns mean by \s.
_SPACE = "\t-\r \x85\xa0  -     　"
_LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
# A Latin word is a piece of its own unless a character follows that may belong to it.
_WORD = f"[{_LATIN}]+(?![A-Za-z\x80-\U0010ffff])"


class PieceEncoder:
    """Encodes texts to unsigned 32-bit ids."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._holds_added = re.compile("|".join(added) or "(?!)").search
        self._keeps_space = self._encode("a b").ids != self._encode("a").ids + self._encode("b").ids
        pieces = f"{_WORD}|[^{_SPACE}]+"
        whole = "|".join(added)
        if self._keeps_space:
            pieces = f" ?{_WORD}| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
            # In longer white space, a blank may belong to what is before it.
            whole = "|".join([*added, f"[{_SPACE}] (?:[{_SPACE}]|$)"])
        self._whole = whole
        self._split = re.compile(pieces).findall
        self._known: dict[str, bytes] = {}
        # How the model is given each letter. Words can go to it directly if a word is never cut or changed as a whole.
        letters = "".join(re.findall(f"[{_LATIN}]", "".join(map(chr, range(256)))))
        blank = " " if self._keeps_space else ""
        self._symbols = {ord(c): "".join(self._model_words(c)) for c in blank + letters}
        word = blank + letters + letters[::-1]
        is_whole = self._model_words(word) == [word.translate(self._symbols)]
        self._is_word = re.compile(f"{blank and ' ?'}[{_LATIN}]+" if is_whole else "(?!)").fullmatch

    def _encode(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _model_words(self, text: str) -> list[str]:
        """What the tokenizer gives its model for a text, one by one."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [word for word, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of some texts at a time, each with ``end_id`` after it, and where each text's end.

        A NULL text has the end id alone.
        """
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + CHUNK_BYTES, "right")))
            yield self._encode_chunk(pc.fill_null(texts.slice(start, end - start), ""), end_id)
            start = end

    def _encode_chunk(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        # A word between blanks has the same ids everywhere, but for a text's first, which has no blank.
        is_whole = pc.match_substring_regex(texts, self._whole) if self._whole else pa.repeat(False, len(texts))
        words = pc.split_pattern(pc.if_else(is_whole, "", texts), " ")
        sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes + 1) - 1
        firsts = ends - sizes
        coded = pc.list_flatten(words).dictionary_encode()
        blank = " " if self._keeps_space else ""
        forms = _strings(pc.binary_join_element_wise(blank, coded.dictionary, ""))
        first_forms = pc.if_else(is_whole, texts, pc.list_element(words, 0)).dictionary_encode()
        ids = self._ids_of([*forms, *_strings(first_forms.dictionary)], len(forms))
        form = np.full(len(coded) + len(texts), len(ids))
        inner = np.ones(len(form), bool)
        inner[ends] = False
        form[inner] = coded.indices.to_numpy()
        form[firsts] = len(forms) + first_forms.indices.to_numpy()
        ids.append(np.array([end_id], ID_TYPE).tobytes())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // ID_BYTES
        starts, table = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(ids), ID_TYPE)
        counts = lengths[form]
        stops = np.cumsum(counts)
        return table[np.arange(stops[-1]) + np.repeat(starts[form] - stops + counts, counts)], stops[ends]

    def _ids_of(self, texts: list[str], first_whole: int) -> list[bytes]:
        """The ids of each text, from those of its pieces; added tokens occur from ``first_whole`` on only."""
        known = self._known
        found = list(map(known.get, texts))
        missing = [i for i, ids in enumerate(found) if ids is None]
        # One list for the pieces of all texts: many small ones would keep the garbage collector busy.
        parts, ends = [], []
        for i in missing:
            if i >= first_whole and self._holds_added(texts[i]):
                found[i] = np.array(self._encode(texts[i]).ids, ID_TYPE).tobytes()
            else:
                parts += self._split(texts[i])
            ends.append(len(parts))
        pieces = set(parts)
        new = pieces.difference(known)
        if len(known) + len(new) + len(missing) > MAX_REMEMBERED:
            self._known = {text: known[text] for text in texts if text in known}
            self._known |= {piece: known[piece] for piece in pieces - new}
        self._learn(list(new))
        known, start = self._known, 0
        for i, end in zip(missing, ends):
            if found[i] is None:
                if end == start + 1:
                    found[i] = known[parts[start]]
                else:
                    found[i] = b"".join([known[piece] for piece in parts[start:end]])
                    if i < first_whole:
                        known[texts[i]] = found[i]
            start = end
        return found

    def _learn(self, pieces: list[str]) -> None:
        words = list(filter(self._is_word, pieces))
        others = list(set(pieces).difference(words))
        for group, ids_of in ((words, self._word_ids), (others, self._piece_ids)):
            for start in range(0, len(group), PIECES_AT_ONCE):
                some = group[start : start + PIECES_AT_ONCE]
                ids, bounds = ids_of(some)
                data, bounds = np.array(ids, ID_TYPE).tobytes(), (np.asarray(bounds) * ID_BYTES).tolist()
                for piece, a, b in zip(some, bounds, bounds[1:]):
                    self._known[piece] = data[a:b]

    def _word_ids(self, words: list[str]) -> tuple[list[int], list[int]]:
        """The ids of Latin words in a row, and where each word's begin and end."""
        tokenize = self._tokenizer.model.tokenize
        ids, bounds = [], [0]
        for word in "\n".join(words).translate(self._symbols).split("\n"):
            ids += [token.id for token in tokenize(word)]
            bounds.append(len(ids))
        return ids, bounds

    def _piece_ids(self, pieces: list[str]) -> tuple[list[int], np.ndarray]:
        """The ids of any pieces in a row, and where each piece's begin and end."""
        if self._keeps_space:
            encoded = self._tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
            piece_of_id = np.array(encoded.word_ids, np.int64)
            return encoded.ids, np.searchsorted(piece_of_id, np.arange(len(pieces) + 1))
        # Line breaks have no ids and keep the pieces apart; this is faster where it works.
        encoded = self._encode("\n".join(pieces))
        places = np.array([offset[0] for offset in encoded.offsets], np.int64)
        return encoded.ids, np.searchsorted(places, np.cumsum([0, *(len(piece) + 1 for piece in pieces)]))


def _strings(texts: pa.Array) -> list[str]:
    """The texts as a list, several times as fast as ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file's content."""
    return keep(("encoder", tokenizer_json), lambda: PieceEncoder(tokenizer_json))


def tokenizer_json(folder: str | None, name: str) -> str:
    """The content of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``.

    It is read on the driver (one to two megabytes) and broadcast, so executors need no copy.
    """
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")
