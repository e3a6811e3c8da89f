"""Dense toxicity features: lexicon densities, second-person pronouns, capitalization, punctuation and obfuscation."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundtrail.llm.batches import (
    NON_SPACE_BYTES,
    WORD_BYTES,
    FlatTexts,
    lengths_to_bounds,
    build_byte_lookup,
    bounds_to_segment_ids,
)

Lexicons = Mapping[str, Sequence[str]]

# Common abusive words in English, German, French and Spanish, by category.
LEXICONS = {
    "insult": """
        idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile cretin fool fools loser losers clown
        clowns jerk halfwit dimwit nitwit buffoon coward liar freak creep ugly brainless
        dummkopf trottel vollidiot depp blöd versager abruti crétin imbécile débile idiota estúpido imbécil tonto
        payaso
    """.split(),
    "contempt": """
        scum scumbag trash garbage filth filthy vermin parasite parasites subhuman worthless useless pathetic
        disgusting vile repulsive despicable degenerate hate
        abschaum ekelhaft widerlich erbärmlich ordure racaille minable dégoûtant basura escoria asqueroso inútil
    """.split(),
    "profanity": """
        fuck fucking fucked fucker motherfucker shit shitty bullshit asshole assholes bastard bastards bitch bitches
        crap dickhead prick twat wanker whore slut
        scheiße arschloch wichser merde putain connard salaud salope mierda puta cabrón gilipollas pendejo
    """.split(),
    "threat": """
        kill murder stab strangle lynch torture slaughter behead exterminate shoot punch
        umbringen töten erschießen tuer égorger crever matar degollar
    """.split(),
}

# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself yourselves youre u ur dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros
""".split()

# Maps common leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$", b"oieastas"), np.uint8)

_NEAR_WORDS, _BURST_WORDS = 5, 50
_UPPER = build_byte_lookup(rb"[A-Z]")
_LETTER = build_byte_lookup(rb"[A-Za-z]")
_PUNCTUATION, _MASKING = build_byte_lookup(rb"[!-/:-@\[-`{-~]"), build_byte_lookup(
    rb"[0-9!#$%*@]"
)


def toxicity_features(
    texts: pa.Array, lexicons: Lexicons, stems: Sequence[str] = ()
) -> dict[str, np.ndarray]:
    """Compute features over each full text, returning one array per feature. All features are 0 for an empty text.

    A word counts as abusive if it is in one of the `lexicons` or starts with one of the `stems`, ignoring case.
    """
    original = FlatTexts.of(texts)
    lowered = FlatTexts.of(pc.utf8_lower(texts))
    words = lowered.words(WORD_BYTES)
    encoded_words = words.values.dictionary_encode()
    text_ids = bounds_to_segment_ids(words.bounds)
    word_counts = np.maximum(np.diff(words.bounds), 1)

    def find_positions(lexicon: Sequence[str], predicate=_is_in) -> np.ndarray:
        return np.flatnonzero(
            predicate(encoded_words.dictionary, lexicon)[
                encoded_words.indices.to_numpy()
            ]
        )

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[positions], minlength=len(texts))

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, text_ids[positions], values)
        return maxima

    abusive_words = [word for lexicon in lexicons.values() for word in lexicon]
    stem_hits = find_positions(stems, _starts_with)
    hits = np.union1d(find_positions(abusive_words), stem_hits)
    pronoun_hits = find_positions(SECOND_PERSON)
    window_ends = np.minimum(hits + _BURST_WORDS, words.bounds[text_ids[hits] + 1])
    distances = _distance_to_nearest(hits, pronoun_hits, text_ids)
    return {
        "abuse_count": count_per_text(hits),
        "abuse_density": count_per_text(hits) / word_counts,
        "peak_density": max_per_text(
            hits, np.searchsorted(hits, window_ends) - np.arange(len(hits))
        )
        / _BURST_WORDS,
        **{
            f"{kind}_density": count_per_text(find_positions(lexicon)) / word_counts
            for kind, lexicon in lexicons.items()
        },
        "stem_density": count_per_text(stem_hits) / word_counts,
        "second_person_rate": count_per_text(pronoun_hits) / word_counts,
        "second_person_closeness": max_per_text(hits, 1 / np.maximum(distances, 1)),
        "directed_density": count_per_text(hits[distances <= _NEAR_WORDS])
        / word_counts,
        "disguised_density": np.maximum(
            _count_deobfuscated_hits(lowered, abusive_words) - count_per_text(hits), 0
        )
        / word_counts,
        "log_words": np.log(word_counts),
        **_character_rates(original),
    }


def _is_in(words: pa.Array, lexicon: Sequence[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(lexicon, pa.large_binary())).to_numpy(
        zero_copy_only=False
    )


def _starts_with(words: pa.Array, stems: Sequence[str]) -> np.ndarray:
    if not stems:
        return np.zeros(len(words), bool)
    pattern = f"^(?:{'|'.join(map(re.escape, stems))})"
    return pc.match_substring_regex(words.cast(pa.large_string()), pattern).to_numpy(
        zero_copy_only=False
    )


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text, or infinity if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    neighbours = targets.take(
        np.searchsorted(targets, positions) + np.array([[-1], [0]]), mode="clip"
    )
    return np.where(
        text_ids[neighbours] == text_ids[positions],
        np.abs(neighbours - positions),
        np.inf,
    ).min(axis=0)


def _adjacent_values(
    flat: FlatTexts, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next value for each byte, padded with 0 at text boundaries."""
    prev_values = np.insert(values, 0, 0)
    next_values = np.append(values, values.dtype.type(0))
    prev_values[flat.offsets] = next_values[flat.offsets] = 0
    return prev_values[:-1], next_values[1:]


def _mark_repeated_bytes(flat: FlatTexts) -> np.ndarray:
    """Return a mask of all but the first byte in each run of three or more identical bytes."""
    is_repeat = flat.data == _adjacent_values(flat, flat.data)[0]
    return is_repeat & np.logical_or(*_adjacent_values(flat, is_repeat))


def _character_rates(flat: FlatTexts) -> dict[str, np.ndarray]:
    is_upper, is_letter, is_punct, is_masking = (
        table.take(flat.data) for table in (_UPPER, _LETTER, _PUNCTUATION, _MASKING)
    )
    masks = {
        "capital_rate": is_upper,
        "shouting_rate": is_upper & _adjacent_values(flat, is_upper)[0],
        "punctuation_rate": is_punct,
        "exclamation_rate": flat.data == ord("!"),
        "question_rate": flat.data == ord("?"),
        "punctuation_run_rate": is_punct & _adjacent_values(flat, is_punct)[0],
        "masked_letter_rate": is_masking
        & np.logical_and(*_adjacent_values(flat, is_letter)),
        "stretched_letter_rate": is_letter & _mark_repeated_bytes(flat),
    }
    return {
        name: flat.count(mask) / np.maximum(np.diff(flat.offsets), 1)
        for name, mask in masks.items()
    }


def _count_deobfuscated_hits(lowered: FlatTexts, lexicon: Sequence[str]) -> np.ndarray:
    """Count lexicon hits per text after normalizing obfuscations like ``1d10t``, ``i.d.i.o.t`` and ``idiooot``."""
    translated = _LEETSPEAK_TABLE.take(lowered.data)
    keep_mask = ~_PUNCTUATION.take(translated) & ~_mark_repeated_bytes(
        FlatTexts(translated, lowered.offsets)
    )
    lengths = np.diff(lowered.offsets) - lowered.count(~keep_mask)
    words = FlatTexts(translated[keep_mask], lengths_to_bounds(lengths)).words(
        NON_SPACE_BYTES
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(_is_in(words.values, lexicon)), words.bounds)
    )
