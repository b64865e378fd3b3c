"""Dense features for toxicity classification, vectorized over a batch of texts.

A lexicon maps terms to weights. A term is either a stem, which is matched as a word prefix, or a whole word
followed by ``WORD_END``.
"""

import re
import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_END = "$"
STEM_LENGTHS = range(4, 9)

# Common English insults and profanity, counted as hits even if they never appear in the labeled data.
INSULTS = """
    asshole bastard bitch bullshit cretin dickhead dumb dumbass fuck fucker fucking idiot idiotic idiots imbecile
    jackass jerk loser losers moron morons pathetic prick scum scumbag shit slut stupid twat wanker whore worthless
""".split()

# Second-person words in English, German, French and Spanish, without apostrophes.
SECOND_PERSON = """
    you your youre yours yourself u ur du dich dir dein deine euch tu toi ton tes vous votre tú usted ustedes vosotros
""".split()

# Maps characters used to evade word filters back to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

EDGE_PUNCTUATION = string.punctuation.replace("$", "").replace("@", "") + "¡¿«»‘’“”„…–—"
REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)

FEATURES = (
    "hits",
    "hit_density",
    "insult_density",
    "learned_density",
    "strongest_term",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
)


def _deobfuscate(word: str) -> str:
    if not any(map(str.isalpha, word)):
        return ""
    return re.sub(
        r"(.)\1{2,}",
        r"\1",
        "".join(filter(str.isalpha, word.translate(LEETSPEAK_TABLE))),
    )


def normalize_tokens(tokens: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the tokens normalized to lowercase letters, and a mask of the obfuscated ones (e.g. "1d.i.0ooot")."""
    words = pc.utf8_trim(pc.utf8_lower(tokens), EDGE_PUNCTUATION)
    mask = pc.or_(
        pc.invert(pc.utf8_is_alpha(words)),
        pc.match_substring_regex(words, REPEATED_LETTER_PATTERN),
    )
    words = pc.replace_with_mask(
        words,
        mask,
        pa.array(map(_deobfuscate, words.filter(mask).to_pylist()), words.type),
    )
    return words, pc.and_(mask, pc.not_equal(words, ""))


def tokenize_texts(texts: pa.Array) -> pa.Array:
    """Split each text on whitespace into a list of normalized tokens."""
    tokens = pc.utf8_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    return pa.ListArray.from_arrays(
        tokens.offsets, normalize_tokens(encoded.dictionary)[0].take(encoded.indices)
    )


def _term_weights(words: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return the maximum weight of the lexicon terms matching each word, or 0 if none match."""
    stems = {
        term: weight for term, weight in lexicon.items() if not term.endswith(WORD_END)
    }
    whole_words = {
        term.removesuffix(WORD_END): weight
        for term, weight in lexicon.items()
        if term not in stems
    }

    def lookup_weights(values: pa.Array, terms: Mapping[str, float]) -> np.ndarray:
        indices = pc.index_in(values, pa.array(list(terms), values.type)).fill_null(
            len(terms)
        )
        return np.array([*terms.values(), 0.0])[indices.to_numpy()]

    stem_weights = (
        lookup_weights(pc.utf8_slice_codeunits(words, 0, length), stems)
        for length in {*map(len, stems)}
    )
    return np.maximum.reduce([lookup_weights(words, whole_words), *stem_weights])


def extract_dense_features(texts: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, all 0 if it is null or empty. Each distinct token is processed once."""
    split = pc.utf8_split_whitespace(texts.fill_null(""))
    encoded = split.flatten().dictionary_encode()
    vocab = encoded.dictionary
    token_ids = encoded.indices.to_numpy()
    text_ids = pc.list_parent_indices(split).to_numpy()
    words, is_obfuscated = normalize_tokens(vocab)

    def find_positions(mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(mask)[token_ids])

    def count_per_text(mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[find_positions(mask)], minlength=len(texts))

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, text_ids[positions], values)
        return result

    weights = _term_weights(words, lexicon)
    is_insult, is_second_person = (
        np.asarray(pc.is_in(words, pa.array(terms)))
        for terms in (INSULTS, SECOND_PERSON)
    )
    is_hit = is_insult | (weights > 0)
    hits = find_positions(is_hit)
    second_person_positions = find_positions(is_second_person)
    proximity = np.zeros(len(hits))
    for offset in (-1, 0) if len(second_person_positions) else ():
        nearest = second_person_positions.take(
            np.searchsorted(second_person_positions, hits) + offset, mode="clip"
        )
        proximity = np.maximum(
            proximity,
            (text_ids[nearest] == text_ids[hits]) / np.maximum(abs(nearest - hits), 1),
        )

    token_counts = np.maximum(count_per_text(pc.not_equal(vocab, "")), 1)
    features = {
        "hits": count_per_text(is_hit),
        "hit_density": count_per_text(is_hit) / token_counts,
        "insult_density": count_per_text(is_insult) / token_counts,
        "learned_density": count_per_text(weights > 0) / token_counts,
        "strongest_term": max_per_text(hits, weights[token_ids[hits]]),
        "second_person_density": count_per_text(is_second_person) / token_counts,
        "second_person_proximity": max_per_text(hits, proximity),
        "capitals_rate": count_per_text(pc.utf8_is_upper(vocab)) / token_counts,
        "punctuation_rate": count_per_text(
            pc.not_equal(pc.utf8_trim(vocab, EDGE_PUNCTUATION), vocab)
        )
        / token_counts,
        "exclamation_rate": count_per_text(pc.ends_with(vocab, "!")) / token_counts,
        "obfuscation_rate": count_per_text(is_obfuscated) / token_counts,
        "obfuscated_hits": count_per_text(is_hit & np.asarray(is_obfuscated)),
    }
    return np.column_stack([features[name] for name in FEATURES])
