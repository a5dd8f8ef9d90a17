"""English Snowball (Porter2) stemmer for lower-case tokens, following the classic revision.

See M. F. Porter, "Snowball: A language for stemming algorithms" (2001). Every character other than
a, e, i, o, u and y is a consonant. While a word is being stemmed, ``Y`` marks a consonantal y.
"""

import re

# Irregular forms, and words that only look inflected.
_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT = {"sky", "news", "howe", "atlas", "cosmos", "bias", "andes"}
_INVARIANT_SINGULARS = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}

# Suffixes and their replacements in steps 2, 3 and 4 of the algorithm.
_STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
# Suffixes that are replaced only when preceded by one of these letters.
_REQUIRED_PRECEDING_CHARS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

_CONSONANTAL_Y = re.compile(r"(^|[aeiouy])y")
_R1_PREFIX = re.compile(r"gener|commun|arsen|[^aeiouy]*[aeiouy]+[^aeiouy]")
_R2_PREFIX = re.compile(r"[^aeiouy]*[aeiouy]+[^aeiouy]")
_VOWEL = re.compile(r"[aeiouy]")
_POSSESSIVE = re.compile(r"'(s'?)?\Z")
_VERB_ENDING = re.compile(r"(eed|ed|ing)(ly)?\Z")
_DOUBLE_CONSONANT = re.compile(r"([bdfgmnprt])\1\Z")
_SHORT_SYLLABLE = re.compile(r"([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])\Z")
_FINAL_Y = re.compile(r"(?<=.[^aeiouy])[yY]\Z")


def stem(token: str) -> str:
    """Return the stem of a lower-case token."""
    if len(token) < 3 or token in _INVARIANT:
        return token
    if token in _IRREGULAR:
        return _IRREGULAR[token]
    word = token.removeprefix("'")
    if not ("a" <= word[-1] <= "z" or word[-1] == "'"):
        return word
    word = _CONSONANTAL_Y.sub(r"\1Y", word)
    r1 = _find_region_start(_R1_PREFIX, word, 0)
    r2 = _find_region_start(_R2_PREFIX, word, r1)

    word = _strip_plural(_POSSESSIVE.sub("", word))
    if word not in _INVARIANT_SINGULARS:
        word = _FINAL_Y.sub("i", _strip_verb_ending(word, r1))
        word = _replace_suffix(word, _STEP_2, r1)
        word = _replace_suffix(word, _STEP_3, r2 if word.endswith("ative") else r1)
        word = _replace_suffix(word, _STEP_4, r2)
        word = _strip_final_e_or_l(word, r1, r2)
    return word.replace("Y", "y")


def _find_region_start(prefix_pattern: re.Pattern, word: str, position: int) -> int:
    match = prefix_pattern.match(word, position)
    return match.end() if match else len(word)


def _strip_plural(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_verb_ending(word: str, r1: int) -> str:
    ending = _VERB_ENDING.search(word)
    if not ending:
        return word
    base = word[: ending.start()]
    if ending.group(1) == "eed":
        return base + "ee" if len(base) >= r1 else word
    if not _VOWEL.search(base):
        return word
    if _DOUBLE_CONSONANT.search(base):
        return base[:-1]
    if base.endswith(("at", "bl", "iz")) or (
        len(base) == r1 and _SHORT_SYLLABLE.search(base)
    ):
        return base + "e"
    return base


def _replace_suffix(word: str, replacements: dict[str, str], region: int) -> str:
    """Replace the longest matching suffix. Shorter ones are not tried if its conditions fail."""
    suffix = max(filter(word.endswith, replacements), key=len, default=None)
    if suffix is None:
        return word
    base = word[: -len(suffix)]
    if len(base) < region or (
        suffix in _REQUIRED_PRECEDING_CHARS
        and base[-1] not in _REQUIRED_PRECEDING_CHARS[suffix]
    ):
        return word
    return base + replacements[suffix]


def _strip_final_e_or_l(word: str, r1: int, r2: int) -> str:
    base = word[:-1]
    if word.endswith(("e", "ll")) and len(base) >= r2:
        return base
    if word.endswith("e") and len(base) >= r1 and not _SHORT_SYLLABLE.search(base):
        return base
    return word
