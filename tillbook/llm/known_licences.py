"""The licence variants that a scan recognises by default.

``licence_texts`` holds the full text of short licences and the standard header of long ones, whose
full texts are matched by digest. One-line notices are generated by combining each licence's names
with common notice phrases.
"""

from collections.abc import Iterator
from itertools import product
from pathlib import Path
from typing import NamedTuple

# Ordered from least to most restrictive.
LICENCE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "reserved",
)
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"
# Length of the canonical prefix used to search for a variant within longer texts.
OPENING_LENGTH = 60


class LicenceVariant(NamedTuple):
    """A licence variant, given by its ``text`` or by the ``digest``, ``opening`` and ``length`` of its canonical form.

    A ``titled`` variant is another variant with a heading prepended, and is not searched for within longer texts.
    """

    licence: str
    terms: str
    text: str | None = None
    digest: str | None = None
    opening: str | None = None
    length: int | None = None
    titled: bool = False


# Maps (licence id, category) to the names used for that licence in notices.
_LICENCE_NAMES = {
    ("CC0-1.0", "public_domain"): ("CC0", "CC0 1.0 Universal"),
    ("0BSD", "public_domain"): ("BSD Zero Clause License", "Zero-Clause BSD"),
    ("MIT", "permissive"): ("MIT License", "MIT License (MIT)"),
    ("ISC", "permissive"): ("ISC License",),
    ("BSD-2-Clause", "permissive"): ("BSD 2-Clause License", "Simplified BSD License"),
    ("BSD-3-Clause", "permissive"): ("BSD 3-Clause License", "New BSD License"),
    ("Apache-2.0", "permissive"): ("Apache License, Version 2.0", "Apache License 2.0"),
    ("CC-BY-4.0", "permissive"): (
        "Creative Commons Attribution 4.0 International License",
    ),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
    ),
    ("LGPL-3.0", "copyleft"): (
        "GNU Lesser General Public License, version 3",
        "LGPLv3",
    ),
    ("GPL-2.0", "copyleft"): ("GNU General Public License, version 2", "GPLv2"),
    ("GPL-3.0", "copyleft"): ("GNU General Public License, version 3", "GPLv3"),
    ("AGPL-3.0", "copyleft"): (
        "GNU Affero General Public License, version 3",
        "AGPLv3",
    ),
    ("CC-BY-SA-4.0", "copyleft"): (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    ("CC-BY-NC-4.0", "non_commercial"): (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
}
# Full texts as shipped by Debian: (licence id, category, canonical prefix) -> {canonical length: digest}.
# Where there are two digests, the shorter text omits the appendix or "All rights reserved".
# Recompute these if the canonical form changes.
_FULL_TEXT_DIGESTS = {
    (
        "CC0-1.0",
        "public_domain",
        "creativecommonslegalcodecc010universalcreativecommonscorpora",
    ): {
        5606: "b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a",
    },
    (
        "BSD-3-Clause",
        "permissive",
        "redistributionanduseinsourceandbinaryformswithorwithoutmodif",
    ): {
        1145: "6f3cace02a6df9041aef9c2a334279febd77e3401e7cdb9fb15084d084079567",
        1162: "030702f0f7d6897c747f72a20442300edd5736042aec7979f0c57c86c52be1d1",
    },
    (
        "Apache-2.0",
        "permissive",
        "apachelicenseversion20january2004httpwwwapacheorglicensester",
    ): {
        8275: "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
        7430: "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a",
    },
    (
        "Artistic-1.0-Perl",
        "copyleft",
        "theartisticlicensepreambletheintentofthisdocumentistostateth",
    ): {
        4832: "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    },
    (
        "MPL-1.1",
        "copyleft",
        "mozillapubliclicenseversion11definitions101commercialusemean",
    ): {
        18650: "d3329e1581bb741f17a21009cd7177a82772c515255af77eef9564e549073fe5",
    },
    (
        "MPL-2.0",
        "copyleft",
        "mozillapubliclicenseversion20definitions11contributormeansea",
    ): {
        11897: "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723",
    },
    (
        "LGPL-2.0",
        "copyleft",
        "gnulibrarygeneralpubliclicenseversion2june199151franklinstre",
    ): {
        19895: "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
        18379: "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    },
    (
        "LGPL-2.1",
        "copyleft",
        "gnulessergeneralpubliclicenseversion21february199951franklin",
    ): {
        20780: "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        19266: "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    },
    (
        "LGPL-3.0",
        "copyleft",
        "gnulessergeneralpubliclicenseversion329june2007everyoneisper",
    ): {
        5854: "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    },
    (
        "GPL-1.0",
        "copyleft",
        "gnugeneralpubliclicenseversion1february198951franklinstfifth",
    ): {
        9675: "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
        7753: "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911",
    },
    (
        "GPL-2.0",
        "copyleft",
        "gnugeneralpubliclicenseversion2june199151franklinstreetfifth",
    ): {
        14118: "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
        11957: "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    },
    (
        "GPL-3.0",
        "copyleft",
        "gnugeneralpubliclicenseversion329june2007everyoneispermitted",
    ): {
        27677: "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
        25684: "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0",
    },
    (
        "GFDL-1.2",
        "copyleft",
        "gnufreedocumentationlicenseversion12november200251franklinst",
    ): {
        16252: "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663",
    },
    (
        "GFDL-1.3",
        "copyleft",
        "gnufreedocumentationlicenseversion133november2008httpfsforge",
    ): {
        18267: "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47",
    },
}
_NOTICE_SUBJECTS = ("", "This work is ", "This project is ", "This software is ")
_NOTICE_PHRASES = ("licensed under", "released under", "distributed under")
_RIGHTS_RESERVED_NOTICE = "All rights reserved."


def _generate_variants(
    licence: str, category: str, names: tuple[str, ...]
) -> Iterator[LicenceVariant]:
    names = [
        article + name for name in (licence, *names) for article in ("", "the ", "a ")
    ]
    for subject, phrase, name in product(_NOTICE_SUBJECTS, _NOTICE_PHRASES, names):
        yield LicenceVariant(licence, category, f"{subject}{phrase} {name}")
    text_path = Path(__file__).with_name("licence_texts") / f"{licence}.txt"
    if text_path.exists():
        text = text_path.read_text(encoding="utf-8")
        for heading in product(["", *names], ["", _RIGHTS_RESERVED_NOTICE]):
            yield LicenceVariant(
                licence, category, "\n".join([*heading, text]), titled=any(heading)
            )


def load_known_variants() -> list[LicenceVariant]:
    """Return the built-in variants: full texts and headers with and without a title, one-line notices and SPDX tags."""
    text_variants = [
        variant
        for key, names in _LICENCE_NAMES.items()
        for variant in _generate_variants(*key, names)
    ]
    digest_variants = [
        LicenceVariant(licence, category, digest=digest, opening=prefix, length=length)
        for (licence, category, prefix), digests in _FULL_TEXT_DIGESTS.items()
        for length, digest in digests.items()
    ]
    spdx_tags = [
        LicenceVariant(licence, category, f"SPDX-License-Identifier: {licence}{suffix}")
        for licence, category, *_ in (*_LICENCE_NAMES, *_FULL_TEXT_DIGESTS)
        for suffix in (
            ("", "-only", "-or-later")
            if "GPL" in licence or "GFDL" in licence
            else ("",)
        )
    ]
    return [
        *text_variants,
        *digest_variants,
        *spdx_tags,
        LicenceVariant(ALL_RIGHTS_RESERVED, "reserved", _RIGHTS_RESERVED_NOTICE),
    ]
