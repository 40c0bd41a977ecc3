"""Reference text templates for licence detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a licence, with its SPDX id and category, such as permissive or copyleft."""

    license: str
    category: str
    text: str


# Maps each SPDX id to its category and the names used for it in licence notices.
LICENSES = {
    "MIT": ("permissive", ["the MIT License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache License 2.0"],
    ),
    "BSD-2-Clause": ("permissive", ["the BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "CC-BY-4.0": (
        "permissive",
        ["CC BY 4.0", "a Creative Commons Attribution 4.0 License"],
    ),
    "CC0-1.0": ("public_domain", ["CC0 1.0", "CC0 1.0 Universal"]),
    "Unlicense": ("public_domain", []),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License 2.0"]),
    "LGPL-2.1": ("copyleft", ["the GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": ("copyleft", ["the GNU Lesser General Public License, version 3"]),
    "GPL-2.0": (
        "copyleft",
        ["the GNU General Public License, version 2", "the GNU GPL v2"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["the GNU General Public License, version 3", "the GNU GPL v3"],
    ),
    "AGPL-3.0": ("copyleft", ["the GNU Affero General Public License, version 3"]),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 License"],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 License"],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 License"],
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        [
            "CC BY-NC-SA 4.0",
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
        ],
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        [
            "CC BY-NC-ND 4.0",
            "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
        ],
    ),
    "LicenseRef-All-Rights-Reserved": ("restricted", []),
}

# Format strings for one-line notices; the placeholder is the licence name.
NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
)

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU {} Public License as published by the Free Software Foundation, either version {} of the "
    "License, or (at your option) any later version."
)

# The distinguishing paragraph from each licence's full text or standard header.
PARAGRAPHS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        'and associated documentation files (the "Software"), to deal in the Software without '
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:"
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}


def build_standard_templates() -> list[LicenseTemplate]:
    """Build templates from each licence's SPDX tag, paragraph, and all notice and name combinations."""
    templates = []
    for spdx_id, (category, names) in LICENSES.items():
        texts = [f"SPDX-License-Identifier: {spdx_id}", PARAGRAPHS.get(spdx_id)]
        texts += [notice.format(name) for name in names for notice in NOTICES]
        templates += [
            LicenseTemplate(spdx_id, category, text) for text in texts if text
        ]
    return templates
