"""License notice templates used by the license scanner."""

import re
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The standard wording of a license notice.

    Attributes:
        wording: Notice text with key phrases in square brackets. Key phrases must match word for
            word, while the surrounding words may vary.
        base: Whether this is a short phrase that unambiguously identifies a license.
    """

    label: str
    wording: str
    base: bool = False

    def stretches(self) -> list[str]:
        """Split the wording on square brackets; odd-indexed segments are the key phrases."""
        return re.split(r"[\[\]]", self.wording)


BASE_PHRASES = (
    LicenseTemplate("mit", "[under the MIT license]", base=True),
    LicenseTemplate("apache-2", "[Apache License, Version 2]", base=True),
    LicenseTemplate("cc-by-nc", "[CC BY-NC]", base=True),
)

# GNU licenses as (label, name, version).
GNU_LICENSES = (
    ("gpl-2", "GNU General Public License", "2"),
    ("gpl-3", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "3"),
    ("agpl-3", "GNU Affero General Public License", "3"),
    ("gfdl-1.3", "GNU Free Documentation License", "1.3"),
)
GNU_WORDINGS = (
    "licensed under the [{name}, version {version}]",
    "under the [{name} v{version}]",
    "under the terms of the [{name}] as published by the Free Software Foundation, "
    "[either version {version}] of the License",
)

# Creative Commons licenses as (label, full name).
CREATIVE_COMMONS = (
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)
CREATIVE_COMMONS_WORDINGS = (
    "under [{label} 3.0]",
    "under [{label} 4.0]",
    "under a [Creative Commons {name} 3.0] Unported License",
    "under a [Creative Commons {name} 4.0] International License",
    "under the [Creative Commons {name} License]",
)

# Maps license labels to SPDX identifiers.
SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
    "cc0": "CC0-1.0",
    "unlicense": "Unlicense",
}

# Opening text of licenses and their standard notices.
NOTICES = (
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), [to deal in the Software '
        "without restriction], including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate("apache-2", "licensed under the [Apache 2.0 License]"),
    LicenseTemplate("apache-2", "licensed under the [Apache License 2.0]"),
    LicenseTemplate("apache-2", "www.[apache.org/licenses/LICENSE-2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee is hereby granted]",
    ),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseTemplate(
        "unlicense", "[free and unencumbered software] released into the public domain"
    ),
    LicenseTemplate("cc0", "under [CC0 1.0] Universal"),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
)

TEMPLATES = (
    *BASE_PHRASES,
    *NOTICES,
    *(
        LicenseTemplate(label, wording.format(name=name, version=version))
        for label, name, version in GNU_LICENSES
        for wording in GNU_WORDINGS
    ),
    *(
        LicenseTemplate(label, wording.format(label=label, name=name))
        for label, name in CREATIVE_COMMONS
        for wording in CREATIVE_COMMONS_WORDINGS
    ),
    *(
        LicenseTemplate(label, f"[SPDX-License-Identifier: {identifier}]")
        for label, identifier in SPDX_IDENTIFIERS.items()
    ),
)
