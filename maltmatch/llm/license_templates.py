"""Text templates for detecting licence declarations in files.

Square brackets mark a template's key phrases, which must match word for word. The first key phrase
determines the match position. Labels are not mutually exclusive: a file that matches a variant also
gets the licence family's label if it matches that template too.
"""

from typing import NamedTuple

MENTION, NOTICE = "mention", "notice"


class LicenseTemplate(NamedTuple):
    label: str
    text: str
    kind: str = NOTICE


# Licence family names without a version or variant.
MENTIONS = (
    LicenseTemplate("gpl", "[GNU General Public License]", MENTION),
    LicenseTemplate("apache", "[Apache License]", MENTION),
    LicenseTemplate("cc-by", "[CC BY]", MENTION),
    LicenseTemplate("mit", "[MIT License]", MENTION),
)

# Other names used to refer to a licence without quoting its notice.
_LICENSE_NAMES = (
    LicenseTemplate("lgpl", "[GNU Lesser General Public License]"),
    LicenseTemplate("lgpl", "[GNU Library General Public License]"),
    LicenseTemplate("agpl", "[GNU Affero General Public License]"),
    LicenseTemplate("mpl", "[Mozilla Public License]"),
    LicenseTemplate("epl", "[Eclipse Public License]"),
    LicenseTemplate("bsl-1.0", "[Boost Software License]"),
    LicenseTemplate("bsd", "[BSD License]"),
    LicenseTemplate("isc", "[ISC License]"),
    LicenseTemplate("cc0-1.0", "[CC0 1.0]"),
    LicenseTemplate("gpl-2.0", "[GPLv2]"),
    *[
        LicenseTemplate(f"{family}-3.0", f"[{family}v3]")
        for family in ("gpl", "lgpl", "agpl")
    ],
)
_BRITISH_SPELLINGS = tuple(
    LicenseTemplate(label, text.replace("License", "Licence"))
    for label, text, _ in (*MENTIONS, *_LICENSE_NAMES)
    if "License" in text
)

# Recommended file headers of public licences, or their opening grant clauses.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the"
    " [GNU {} Public License] as published by the Free Software Foundation, either"
    " [version {} of the License], or (at your option) any later version."
)
_NOTICES = (
    LicenseTemplate("gpl-2.0", _GNU_NOTICE.format("General", "2")),
    LicenseTemplate("gpl-3.0", _GNU_NOTICE.format("General", "3")),
    LicenseTemplate("lgpl-2.1", _GNU_NOTICE.format("Lesser General", "2.1")),
    LicenseTemplate("lgpl-3.0", _GNU_NOTICE.format("Lesser General", "3")),
    LicenseTemplate("agpl-3.0", _GNU_NOTICE.format("Affero General", "3")),
    LicenseTemplate(
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the [GNU Free Documentation License]",
    ),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " [without restriction], including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "bsl-1.0",
        "Permission is hereby granted, free of charge, to [any person or organization] obtaining a"
        " copy of the software and [accompanying documentation] covered by this license",
    ),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are"
        " permitted] provided that the following conditions are met",
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to [endorse or promote products] derived"
        " from this software without specific [prior written permission]",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software [for any purpose with or"
        " without fee] is hereby granted, [provided that] the above copyright notice and this"
        " permission notice appear in all copies",
    ),
    LicenseTemplate(
        "zlib",
        "Permission is [granted to anyone] to use this software for any purpose, including"
        " commercial applications, and to alter it and [redistribute it freely]",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",
    ),
    LicenseTemplate(
        "epl-2.0",
        "This program and the accompanying materials are made available under the terms of the"
        " [Eclipse Public License 2.0]",
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenseTemplate(
        "cc0-1.0",
        "has [waived all copyright] and related or [neighboring rights] to this work",
    ),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
)

# One-line declarations that name a version or a variant.
_CREATIVE_COMMONS = {
    "cc-by": "",
    "cc-by-sa": "ShareAlike",
    "cc-by-nd": "NoDerivatives",
    "cc-by-nc": "NonCommercial",
    "cc-by-nc-sa": "NonCommercial ShareAlike",
    "cc-by-nc-nd": "NonCommercial NoDerivatives",
}
_DECLARATIONS = (
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    LicenseTemplate(
        "gpl-2.0", "Licensed under the [GNU General Public License, version 2]"
    ),
    LicenseTemplate(
        "gpl-3.0", "Licensed under the [GNU General Public License, version 3]"
    ),
    *[
        LicenseTemplate(label, f"[{label}]")
        for label, terms in _CREATIVE_COMMONS.items()
        if terms
    ],
    *[
        LicenseTemplate(label, f"[Creative Commons Attribution {terms}] License")
        for label, terms in _CREATIVE_COMMONS.items()
    ],
)

# Machine-readable tags for the labels above that are SPDX identifiers. In a compound expression,
# each identifier gets its own label, whether it is joined with AND or OR.
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_IDENTIFIERS = tuple(
    LicenseTemplate(label, text)
    for label in (
        "agpl-3.0 apache-2.0 bsd-3-clause bsl-1.0 cc0-1.0 epl-2.0 gpl-2.0 gpl-3.0 isc lgpl-2.1"
        " lgpl-3.0 mit mpl-2.0 unlicense zlib"
    ).split()
    for text in (
        f"[{_SPDX_TAG} {label}]",
        f"[{_SPDX_TAG}] [AND {label}]",
        f"[{_SPDX_TAG}] [OR {label}]",
    )
)

TEMPLATES = (
    *MENTIONS,
    *_LICENSE_NAMES,
    *_BRITISH_SPELLINGS,
    *_NOTICES,
    *_DECLARATIONS,
    *_SPDX_IDENTIFIERS,
)
