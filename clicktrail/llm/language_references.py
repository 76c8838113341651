"""Reference character-class and word frequency distributions for prose in each language."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Regex for each character class. The remaining classes are whitespace and `symbol` (all others).
# Java evaluates class members as nested pairs, so the rarer letters are grouped in a nested class.
CHARACTER_PATTERNS = {
    "lower": r"[\p{Ll}[\p{Lo}\p{Lm}\p{M}]]+",
    "upper": r"[\p{Lu}\p{Lt}]+",
    "digit": r"\p{N}+",
    "punctuation": r"[.,;:!?'\"()¿¡…„。、，\p{Pd}\p{Pi}\p{Pf}]+",
}
# Approximate relative frequency of each class in edited Latin-script prose.
PROSE_CHARACTER_DISTRIBUTION = {
    "space": 0.165,
    "lower": 0.775,
    "upper": 0.025,
    "digit": 0.006,
    "punctuation": 0.028,
    "symbol": 0.001,
}
# The most common words in each language, in descending order of frequency.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by at this are from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur",
    "es": "de la que el en y a los del se las por un para con no una su al es",
    "it": "di e il la che in a per un del non è una i si le della con da al",
    "pt": "de a o que e do da em um para com não uma os no se na por mais as",
    "nl": "de van het een en in is dat op te voor met zijn die niet aan er ook als om",
}
# By Zipf's law, the word of rank r has a frequency of about TOP_WORD_SHARE / r ** ZIPF_EXPONENT.
TOP_WORD_SHARE = 0.06
ZIPF_EXPONENT = 0.75


@dataclass(frozen=True)
class LanguageReference:
    """Reference frequency distributions for one language.

    Attributes:
        words: Relative frequency of each common word among all lowercased letter sequences.
        characters: Relative frequency of each character class in `PROSE_CHARACTER_DISTRIBUTION`.
    """

    lang: str
    words: Mapping[str, float]
    characters: Mapping[str, float] = field(
        default_factory=PROSE_CHARACTER_DISTRIBUTION.copy
    )


def build_zipf_reference(lang: str, ranked_words: str) -> LanguageReference:
    """Build a reference by applying Zipf's law to a language's top words, most frequent first."""
    ranks = enumerate(ranked_words.split(), 1)
    return LanguageReference(
        lang, {word: TOP_WORD_SHARE / rank**ZIPF_EXPONENT for rank, word in ranks}
    )


BUILT_IN_REFERENCES = tuple(
    build_zipf_reference(lang, words) for lang, words in COMMON_WORDS.items()
)
