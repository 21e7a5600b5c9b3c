"""Seed lexicon for toxicity scoring, used before any fitting on labelled data."""

# English insults and threats. A trailing * matches any suffix.
ABUSIVE_TERMS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dickhead*",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile*",
    "jackass*",
    "kill yourself",
    "moron*",
    "piece of shit",
    "scum",
    "scumbag*",
)
# English words that are often, but not always, meant as insults.
RUDE_TERMS = (
    "clown",
    "clowns",
    "disgusting",
    "dumb",
    "garbage",
    "hate you",
    "jerk",
    "loser",
    "losers",
    "pathetic",
    "shut up",
    "stupid*",
    "trash",
    "ugly",
    "worthless",
)
# Harmless phrases that contain one of the terms above.
ALLOWED_PHRASES = (
    "circus clown*",
    "clown fish",
    "dumb luck",
    "dumb terminal*",
    "garbage bag*",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "ugly duckling",
    "winners and losers",
)

# Latin letters mapped to their Cyrillic and Greek homoglyphs.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Letters mapped to their leetspeak digits and symbols. The digit 1 is ambiguous (i or l).
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "!",
    "o": "0",
    "s": "5$",
    "t": "7",
}
