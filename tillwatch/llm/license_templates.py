"""Templates for detecting common licenses by their names, notices and opening clauses."""

from collections.abc import Sequence
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. A match must contain every key phrase, or the full text if there are none."""

    label: str
    text: str
    key_phrases: Sequence[str] = ()


# The three templates for which reports count individual occurrences.
CORE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

_GNU_LICENSES = {
    "gpl-2": ("GNU General Public License", "2"),
    "gpl-3": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3": ("GNU Lesser General Public License", "3"),
    "agpl-3": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS_TERMS = {
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "isc": "ISC",
    "apache-2": "Apache-2.0",
    "bsd-2": "BSD-2-Clause",
    "bsd-3": "BSD-3-Clause",
    "mpl-2": "MPL-2.0",
    "epl-2": "EPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
    "unlicense": "Unlicense",
}

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

_CLAUSE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        ("is hereby granted, free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("for any purpose with or without fee is hereby granted",),
    ),
    LicenseTemplate(
        "bsd-2", _BSD_CLAUSES, ("source and binary forms", "are permitted provided")
    ),
    LicenseTemplate(
        "bsd-3",
        f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
        ("source and binary forms", "are permitted provided", "endorse or promote"),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
    *(
        LicenseTemplate(
            label,
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"{name} as published by the Free Software Foundation, either version {version} of the License",
            (name, f"version {version}"),
        )
        for label, (name, version) in _GNU_LICENSES.items()
    ),
)

_NAME_TEMPLATES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate("mpl-2", "Mozilla Public License Version 2.0"),
    LicenseTemplate("epl-2", "Eclipse Public License 2.0"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    *(LicenseTemplate(label, label) for label in _CREATIVE_COMMONS_TERMS),
    *(
        LicenseTemplate(label, f"Creative Commons {terms}")
        for label, terms in _CREATIVE_COMMONS_TERMS.items()
    ),
    *(
        LicenseTemplate(label, f"{name}, version {version}")
        for label, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(label, f"{name} v{version}")
        for label, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {name}")
        for label, name in _SPDX_IDENTIFIERS.items()
    ),
)

TEMPLATES = (*CORE_TEMPLATES, *_NAME_TEMPLATES, *_CLAUSE_TEMPLATES)
