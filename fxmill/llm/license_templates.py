"""Text templates for license detection."""

from collections.abc import Iterator
from typing import NamedTuple

UNKNOWN = "unknown"
# Ordered from most to least restrictive. "All rights reserved" is last because it also precedes many license grants.
CATEGORIES = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    UNKNOWN,
    "permissive",
    "public_domain",
    "reserved",
)


class LicenseTemplate(NamedTuple):
    license: str
    category: str
    wording: str


# SPDX identifier, category, and the names used for the license in notices.
_LICENSE_NAMES = (
    ("MIT", "permissive", "MIT License", "MIT"),
    ("MIT-0", "permissive", "MIT No Attribution", "MIT-0"),
    ("ISC", "permissive", "ISC License", "ISC"),
    ("Apache-2.0", "permissive", "Apache License, Version 2.0", "Apache 2.0"),
    ("BSD-2-Clause", "permissive", "BSD 2-Clause", "2-Clause BSD"),
    ("BSD-3-Clause", "permissive", "BSD 3-Clause", "3-Clause BSD"),
    ("BSL-1.0", "permissive", "Boost Software License, Version 1.0"),
    ("MPL-2.0", "copyleft", "Mozilla Public License, Version 2.0", "MPL 2.0"),
    ("EPL-2.0", "copyleft", "Eclipse Public License 2.0"),
    (
        "GPL-2.0",
        "copyleft",
        "GNU General Public License, version 2",
        "GNU GPL v2",
        "GPL v2",
    ),
    (
        "GPL-3.0",
        "copyleft",
        "GNU General Public License, version 3",
        "GNU GPL v3",
        "GPL v3",
    ),
    (
        "LGPL-2.1",
        "copyleft",
        "GNU Lesser General Public License, version 2.1",
        "LGPL v2.1",
    ),
    ("LGPL-3.0", "copyleft", "GNU Lesser General Public License, version 3", "LGPL v3"),
    ("AGPL-3.0", "copyleft", "GNU Affero General Public License, version 3", "AGPL v3"),
    ("GFDL-1.3", "copyleft", "GNU Free Documentation License, Version 1.3"),
    ("CC0-1.0", "public_domain", "CC0 1.0", "Creative Commons Zero"),
    ("Unlicense", "public_domain", "Unlicense"),
)

# Creative Commons licenses: code, category, full name.
_CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "no_derivatives", "Attribution-NoDerivatives"),
    ("BY-NC", "non_commercial", "Attribution-NonCommercial"),
    ("BY-NC-SA", "non_commercial", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "non_commercial", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. "
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"
)
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License"
)

# Grant clauses taken from the license texts and their standard headers.
_GRANT_PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies "
        "or substantial portions of the Software."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-2-Clause": _BSD_CLAUSES + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CLAUSES + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def standard_templates() -> list[LicenseTemplate]:
    """Return templates for each license's short notices and, where available, its grant clause."""
    templates = [
        LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved")
    ]
    for spdx_id, category, *names in _LICENSE_NAMES:
        wordings = [
            f"{prefix} {name}"
            for prefix in ("Licensed under", "License:")
            for name in names
        ]
        wordings += [_GRANT_PASSAGES[spdx_id]] if spdx_id in _GRANT_PASSAGES else []
        templates += [
            LicenseTemplate(spdx_id, category, wording) for wording in wordings
        ]
    return templates + list(_creative_commons_templates())


def _creative_commons_templates() -> Iterator[LicenseTemplate]:
    """Yield CC license names as standalone notices, with and without a version. Skip a bare "CC BY" as ambiguous."""
    for code, category, name in _CREATIVE_COMMONS:
        names = [f"Creative Commons {name}", f"CC {code}"]
        for version in _CREATIVE_COMMONS_VERSIONS:
            for wording in (*names, f"{names[0]} License"):
                yield LicenseTemplate(
                    f"CC-{code}-{version}", category, f"{wording} {version}"
                )
        yield from (
            LicenseTemplate(f"CC-{code}", category, wording)
            for wording in names
            if wording != "CC BY"
        )
