"""Catalogue of known licence sentences and the rules that map sentence sequences to licences."""

from __future__ import annotations

from typing import NamedTuple

# Licence categories, ordered from least to most restrictive for reuse.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class LicenceRule(NamedTuple):
    """Matches a licence when `sentences` occur in order, with at most `gap` unknown sentences between any two.

    A `preamble` within the same gap before them is consumed as part of the licence and is not matched separately.
    """

    licence: str
    category: str
    sentences: tuple[str, ...]
    gap: int = 4
    preamble: str | None = "reserved"


# Maps each SPDX identifier to its category, followed by the aliases used in one-sentence notices. An unversioned
# identifier covers notices that do not specify a version.
NAMED_LICENCES = {
    "Apache-2.0": ("permissive", "Apache Software License 2.0", "Apache License"),
    "Artistic-2.0": ("permissive",),
    "BSD": ("permissive", "BSD-style License"),
    "BSD-2-Clause": ("permissive", "2-clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": (
        "permissive",
        "3-clause BSD License",
        "New BSD License",
        "Modified BSD License",
    ),
    "BSL-1.0": ("permissive", "Boost Software License, Version 1.0"),
    "BUSL-1.1": ("proprietary", "Business Source License 1.1"),
    "CC0-1.0": (
        "public_domain",
        "CC0",
        "Creative Commons Zero",
        "Creative Commons CC0",
        "Creative Commons CC0 1.0",
    ),
    "EPL-1.0": ("copyleft", "Eclipse Public License 1.0"),
    "EPL-2.0": ("copyleft", "Eclipse Public License 2.0"),
    "EUPL-1.2": ("copyleft", "European Union Public Licence 1.2"),
    "ISC": ("permissive",),
    "MIT": ("permissive", "Expat License", "MIT-style License"),
    "MPL-1.1": ("copyleft", "Mozilla Public License 1.1"),
    "MPL-2.0": ("copyleft", "Mozilla Public License 2.0"),
    "ODbL-1.0": ("copyleft", "ODbL", "Open Database License"),
    "OFL-1.1": ("copyleft", "SIL Open Font License 1.1"),
    "Unlicense": ("public_domain",),
    "Zlib": ("permissive",),
}

# Maps each GNU licence to the ID of its unversioned notice sentence, its full name and its versions.
_GNU_LICENCES = {
    "AGPL": ("gnu.affero", "Affero General Public License", ("3.0",)),
    "GFDL": ("gnu.documentation", "Free Documentation License", ("1.2", "1.3")),
    "GPL": ("gnu.general", "General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("gnu.lesser", "Lesser General Public License", ("2.1", "3.0")),
}
_GNU_NAMES = {
    acronym: (acronym, f"GNU {acronym}", f"GNU {name}")
    for acronym, (_, name, _) in _GNU_LICENCES.items()
}
_GNU_VERSIONS = [
    (acronym, version)
    for acronym, (*_, versions) in _GNU_LICENCES.items()
    for version in versions
]
NAMED_LICENCES |= {
    f"{acronym}-{version}": (
        "copyleft",
        *(f"{name} version {version}" for name in _GNU_NAMES[acronym]),
    )
    for acronym, version in _GNU_VERSIONS
}

# Creative Commons licences: every set of terms is combined with every version.
_CREATIVE_COMMONS_TERMS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("no_derivatives", "Attribution-NoDerivatives"),
    "BY-NC": ("non_commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non_commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("non_commercial", "Attribution-NonCommercial-NoDerivatives"),
}
NAMED_LICENCES |= {
    f"CC-{terms}{version}": (
        category,
        *(
            f"Creative Commons {alias}{version}"
            for alias in (name, terms, f"CC {terms}")
        ),
    )
    for terms, (category, name) in _CREATIVE_COMMONS_TERMS.items()
    for version in ("", "-1.0", "-2.0", "-2.5", "-3.0", "-4.0")
}

# Titles of the full licence texts.
_TITLES = {
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "Artistic-2.0": "The Artistic License 2.0",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "CC0 1.0 Universal",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0",
} | {
    f"CC-{terms}-4.0": f"Creative Commons {name} 4.0 International Public License"
    for terms, (_, name) in _CREATIVE_COMMONS_TERMS.items()
}

# Sentences from licence texts and standard headers, keyed by sentence ID. `;` and `:` also end a sentence.
_SENTENCE_VARIANTS = {
    "reserved": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
    "dedicated": (
        "This work is in the public domain",
        "This work is dedicated to the public domain",
    ),
    "unlicense.grant": (
        "This is free and unencumbered software released into the public domain",
    ),
    "mit.grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions",
    ),
    "mit.notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ),
    "isc.grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "bsd.grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "bsd.source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ),
    "bsd.binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
    ),
    "bsd.endorsement": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
    ),
}

SENTENCES = (
    _SENTENCE_VARIANTS
    | {f"title.{licence}": (title,) for licence, title in _TITLES.items()}
    | {
        f"notice.{licence}": tuple(
            f"Licensed under {name}" for name in (licence, *aliases)
        )
        for licence, (_, *aliases) in NAMED_LICENCES.items()
    }
    | {
        sentence_id: tuple(
            f"you can redistribute it and/or modify it under the {name}"
            for name in _GNU_NAMES[acronym]
        )
        for acronym, (sentence_id, *_) in _GNU_LICENCES.items()
    }
    | {
        f"gnu.{version.removesuffix('.0')}": (
            f"version {version} of the License",
            f"either version {version}, or (at your option) any later version",
            f"either version {version} of the License, or (at your option) any later version",
        )
        for _, version in _GNU_VERSIONS
    }
)

# Ordered by precedence: a matching rule consumes its sentences, so later rules cannot match them again.
RULES = (
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd.grant", "bsd.source", "bsd.binary", "bsd.endorsement"),
    ),
    LicenceRule(
        "BSD-2-Clause", "permissive", ("bsd.grant", "bsd.source", "bsd.binary")
    ),
    LicenceRule("MIT", "permissive", ("mit.grant", "mit.notice")),
    LicenceRule("ISC", "permissive", ("isc.grant",)),
    LicenceRule("Unlicense", "public_domain", ("unlicense.grant",)),
    # The MPL-1.1 header includes a later "All rights reserved" for the initial developer.
    LicenceRule("MPL-1.1", "copyleft", ("notice.MPL-1.1", "reserved"), gap=16),
    *(
        LicenceRule(
            f"{acronym}-{version}",
            "copyleft",
            (_GNU_LICENCES[acronym][0], f"gnu.{version.removesuffix('.0')}"),
        )
        for acronym, version in _GNU_VERSIONS
    ),
    *(
        LicenceRule(licence, NAMED_LICENCES[licence][0], (f"title.{licence}",))
        for licence in _TITLES
    ),
    *(
        LicenceRule(licence, category, (f"notice.{licence}",))
        for licence, (category, *_) in NAMED_LICENCES.items()
    ),
    *(
        LicenceRule(acronym, "copyleft", (sentence_id,))
        for acronym, (sentence_id, *_) in _GNU_LICENCES.items()
    ),
    LicenceRule(
        "LicenseRef-Public-Domain", "public_domain", ("dedicated",), preamble=None
    ),
    LicenceRule(
        "LicenseRef-All-Rights-Reserved", "proprietary", ("reserved",), preamble=None
    ),
)
