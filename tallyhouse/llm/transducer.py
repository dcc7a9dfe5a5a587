"""A BPE tokenizer with end-of-word suffixes, compiled to a deterministic finite-state transducer.

The transducer consumes code points. A state holds the current word's character class and the
pending suffix whose tokenization can still change with later input. Each transition stores the
count and ids of the tokens it emits. Lowercasing, pre-tokenization and merges are all compiled in.

The state space is finite but far too large to enumerate, so transitions are compiled on first
use, like the lazy DFA of a regex engine.
"""

import json
import re
import unicodedata
from array import array
from functools import lru_cache
from itertools import pairwise, repeat

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from tallyhouse.llm.batches import concat_ranges

START = 0

Tokens = tuple[str, ...]

# Pre-tokenization pattern used by the supported tokenizers.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD = "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Character classes, also used as state modes.
_SPACE, _LETTER, _DIGIT, _SIGN, _APOSTROPHE, _SPECIAL = " a0!'<"

# Placeholder code points for special tokens. Lone surrogates never occur in valid text.
_SPECIAL_CODES = range(0xD800, 0xDC00)

# A transition is packed into one integer: next state, token id offset and token count.
_STATE_SHIFT, _IDS_SHIFT = 40, 12
_COUNT_MASK = (1 << _IDS_SHIFT) - 1
_IDS_MASK = (1 << _STATE_SHIFT - _IDS_SHIFT) - 1

_CODE_BITS = 21
_SLOT_BITS = 21
_MAX_STATES = 500_000
_FREE, _NO_MERGE = -1, 1 << 30


def read_tokenizer_definition(
    path: str,
) -> tuple[dict[str, int], list[Tokens], str, list[str]]:
    """Read the vocab, merges, end-of-word suffix and special tokens from a `tokenizers` file."""
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    normalizer_steps = (definition["normalizer"] or {}).get("normalizers", [])
    pre_tokenizer_steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    if (
        not model.get("end_of_word_suffix")
        or [step["type"] for step in normalizer_steps]
        != ["NFC", "Replace", "Lowercase"]
        or [step.get("pattern") for step in pre_tokenizer_steps]
        != [{"Regex": _WORD}, None]
        or any(token["normalized"] or token["single_word"] for token in added_tokens)
    ):
        raise ValueError(f"{path} is not a lower-casing BPE tokenizer with word ends.")
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    return (
        model["vocab"] | special_ids,
        merges,
        model["end_of_word_suffix"],
        list(special_ids),
    )


class Transducer:
    """Lazy transducer for one tokenizer. States are integer ids; whitespace resets to `START`."""

    def __init__(
        self,
        ids: dict[str, int],
        merges: list[Tokens],
        eow_suffix: str,
        special_tokens: list[str],
    ):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._ids = ids
        self._word_end = eow_suffix
        self._specials = special_tokens
        tokens = {(left + right).removesuffix(eow_suffix) for left, right in merges}
        self._token_starts = {
            token[:n] for token in tokens for n in range(2, len(token) + 1)
        }
        self._symbols = dict(zip(special_tokens, map(chr, _SPECIAL_CODES)))
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._any_special = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._splitter = pre_tokenizers.Split(Regex(_WORD), "removed", invert=True)
        self._speller = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._letters_of = lru_cache(1 << 16)(self._classify)
        self._open_tokens = lru_cache(1 << 15)(lambda text: self._merge(list(text)))
        self._word_tokens = lru_cache(1 << 15)(self._merge_word)
        self._keys = np.empty(1 << _SLOT_BITS, np.int64)
        self._transitions = np.empty(1 << _SLOT_BITS, np.int64)
        self._forget()

    def prepare(self, text: str) -> str:
        """Replace each special token with its placeholder code point and normalize to NFC."""
        text = self._any_special.sub(lambda m: self._symbols[m[0]], text)
        if unicodedata.is_normalized("NFC", text):
            return text
        return re.sub(
            "[^\ud800-\udbff]+", lambda m: normalizers.NFC().normalize_str(m[0]), text
        )

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run code point rows in lockstep from `states`; return the end states and transitions."""
        transitions = np.empty(chunks.T.shape, np.int64)
        for step, code_points in enumerate(np.ascontiguousarray(chunks.T)):
            transitions[step] = self._look_up(states << _CODE_BITS | code_points)
            states = transitions[step] >> _STATE_SHIFT
        return states, transitions.T

    @staticmethod
    def counts(transitions: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted by each transition."""
        return transitions & _COUNT_MASK

    def ids(self, transitions: np.ndarray) -> np.ndarray:
        """Return the token ids emitted by a sequence of transitions."""
        emitting = transitions[np.flatnonzero(self.counts(transitions) > 0)]
        indices = concat_ranges(
            emitting >> _IDS_SHIFT & _IDS_MASK, self.counts(emitting)
        )
        return np.frombuffer(self._listed_ids, np.int32)[indices]

    def trim(self, state_id: int) -> int:
        """Reset the state cache if it exceeds the limit. Return the given state's current id."""
        state = self._states[state_id]
        if len(self._states) > _MAX_STATES:
            self._forget()
        return self._number(state)

    def _forget(self) -> None:
        self._states, self._numbers = [_SPACE], {_SPACE: START}
        self._listed_ids = array("i")
        self._keys[:], self._n_keys = _FREE, 0

    def _number(self, state: str) -> int:
        """Get or assign the id of a state, encoded as its mode followed by its pending bytes."""
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up transitions by `(state, code point)` key in a linear-probing hash table."""
        if self._n_keys + len(keys) > len(self._keys) // 2:
            self._keys[:], self._n_keys = _FREE, 0
        mask = len(self._keys) - 1
        slots = (keys * 0x2545F4914F6CDD1D >> 64 - _SLOT_BITS) & mask
        unresolved = np.flatnonzero(self._keys.take(slots) != keys)
        while len(unresolved):
            to_insert = unresolved[self._keys[slots[unresolved]] == _FREE]
            if len(to_insert):
                self._keys[slots[to_insert]] = keys[to_insert]
                filled = np.unique(slots[to_insert])
                self._transitions[filled] = list(
                    map(self._compile, self._keys[filled].tolist())
                )
                self._n_keys += len(filled)
            unresolved = unresolved[self._keys[slots[unresolved]] != keys[unresolved]]
            slots[unresolved] = (slots[unresolved] + 1) & mask
        return self._transitions.take(slots)

    def _compile(self, key: int) -> int:
        state_id, code_point = divmod(key, 1 << _CODE_BITS)
        mode, pending, tokens = (
            self._states[state_id][0],
            self._states[state_id][1:],
            (),
        )
        for kind, char_bytes in self._letters_of(chr(code_point)):
            mode, pending, emitted = self._read(mode, pending, kind, char_bytes)
            tokens += emitted
        emission = len(self._listed_ids) << _IDS_SHIFT | len(tokens)
        self._listed_ids.extend([self._ids[token] for token in tokens])
        return self._number(mode + pending) << _STATE_SHIFT | emission

    def _classify(self, char: str) -> list[tuple[str, str]]:
        """Lowercase `char` and return each resulting character's class and byte-level encoding.

        Uses the tokenizer's own components because their Unicode tables differ from Python's.
        """
        if ord(char) in _SPECIAL_CODES:
            return [(_SPECIAL, self._specials[_SPECIAL_CODES.index(ord(char))])]

        def classify_char(c: str) -> tuple[str, str]:
            n_alone, n_after_letter, n_after_symbol = (
                len(self._splitter.pre_tokenize_str(prefix + c))
                for prefix in ("", "a", "!")
            )
            if not n_alone:
                return _SPACE, ""
            kind = (
                _LETTER
                if n_after_letter == 1
                else _SIGN if n_after_symbol == 1 else _DIGIT
            )
            return kind, self._speller.pre_tokenize_str(c)[0][0]

        return [classify_char(c) for c in normalizers.Lowercase().normalize_str(char)]

    def _read(
        self, mode: str, pending: str, kind: str, char_bytes: str
    ) -> tuple[str, str, Tokens]:
        """Consume one character and return the new mode, pending bytes and emitted tokens."""
        extended = pending + char_bytes
        if mode == _APOSTROPHE:
            if extended in _CONTRACTIONS:
                return _SPACE, "", self._word_tokens(extended)
            if char_bytes and any(word.startswith(extended) for word in _CONTRACTIONS):
                return _APOSTROPHE, extended, ()
            if pending == "'":
                return self._read(_SIGN, pending, kind, char_bytes)
            mode, pending, emitted = self._read(_LETTER, pending[1:], kind, char_bytes)
            return mode, pending, self._word_tokens("'") + emitted
        if kind == mode != _SPACE:
            finalized = self._final_tokens(extended)
            return mode, extended[sum(map(len, finalized)) :], finalized

        emitted = self._word_tokens(pending)
        if kind in (_LETTER, _SIGN):
            return _APOSTROPHE if char_bytes == "'" else kind, char_bytes, emitted
        char_tokens = (
            (char_bytes,) if kind == _SPECIAL else self._word_tokens(char_bytes)
        )
        return _SPACE, "", emitted + char_tokens

    def _final_tokens(self, pending: str) -> Tokens:
        """Return the leading tokens of `pending` that no continuation of the word can change.

        Merges never cross a token boundary, so the prefix before one is tokenized independently.
        Tokens are therefore final if they match for every possible start of the last token.
        """
        if pending in self._token_starts:
            return ()
        common_prefix = self._open_tokens(pending[:-1])
        for start in range(1, len(pending) - 1):
            if pending[start:] in self._token_starts:
                candidate = self._open_tokens(pending[:start])
                while common_prefix != candidate[: len(common_prefix)]:
                    common_prefix = common_prefix[:-1]
                if not common_prefix:
                    break
        return common_prefix

    def _merge_word(self, word: str) -> Tokens:
        return self._merge([*word[:-1], word[-1] + self._word_end]) if word else ()

    def _merge(self, tokens: list[str]) -> Tokens:
        """Apply BPE merges, lowest rank first. Each merge only affects adjacent pairs' ranks."""
        get_rank = self._ranks.get
        ranks = [*map(get_rank, pairwise(tokens), repeat(_NO_MERGE)), _NO_MERGE]
        while (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], tokens[i]), _NO_MERGE)
            if i + 1 < len(tokens):
                ranks[i] = get_rank((tokens[i], tokens[i + 1]), _NO_MERGE)
        return tuple(tokens)
