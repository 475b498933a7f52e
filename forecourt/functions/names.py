"""Normalise make and model names so that spelling variants share a key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps lower-case accented Latin, Cyrillic and Armenian letters to ASCII.
_TRANSLITERATIONS = {
    "àáâãäåçčćèéêëěìíîïñňòóôõöøřšùúûüýž": "aaaaaaccceeeeeiiiinnoooooorsuuuuyz",
    "абвгдеёжзийклмнопрстуфхцчшщыэюя": "abvgdeejziiklmnoprstufhccssyeua",
    "աբգդեզէըթժիլխծկհձղճմյնշոչպջռսվտրցւփքօֆ": "abgdezeetjilhckhzgcmynsocpjrsvtrcupkof",
}


def name_key(name: Column | str) -> Column:
    """Lower-case and transliterate ``name``, collapse non-alphanumeric runs to single spaces, and trim it."""
    transliterated = F.translate(
        F.lower(name), "".join(_TRANSLITERATIONS), "".join(_TRANSLITERATIONS.values())
    )
    return F.trim(F.regexp_replace(transliterated, r"[^\p{L}\p{N}]+", " "))
