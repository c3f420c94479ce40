"""Templates for detecting common licences by their standard notices and names."""

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """Reference text for a licence. Every key phrase must match exactly, regardless of the overall score."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Coarse labels assigned on an exact phrase match.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Common licence names, keyed by SPDX identifier.
_LICENCE_NAMES = {
    "apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "bsd-2-clause": ("BSD 2-Clause", "2-Clause BSD"),
    "bsd-3-clause": ("BSD 3-Clause", "3-Clause BSD"),
    "cc0-1.0": ("CC0 1.0",),
    "epl-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v. 2.0"),
    "isc": ("ISC License",),
    "mit": ("MIT License", "MIT Licence"),
    "mpl-2.0": ("Mozilla Public License 2.0", "Mozilla Public License Version 2.0"),
    "unlicense": ("The Unlicense",),
}

# Title and version of each GNU licence.
_GNU_LICENCES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}

# Creative Commons licence abbreviations and their full names.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

_NOTICE_TEMPLATES = (
    LicenceTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("Apache License", "2.0"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
        ("redistribution and use", "are permitted", "must retain"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("for any purpose", "with or without fee", "is hereby granted"),
    ),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
        ("is hereby granted", "free of charge", "without restriction"),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        ("Mozilla Public License", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        ("free and unencumbered", "public domain"),
    ),
)


def _build_name_templates(label: str, *names: str) -> list[LicenceTemplate]:
    return [
        LicenceTemplate(label, name, (name,))
        for name in (*names, f"SPDX-License-Identifier: {label}")
    ]


def build_standard_templates() -> list[LicenceTemplate]:
    templates = list(_NOTICE_TEMPLATES)
    for label, names in _LICENCE_NAMES.items():
        templates += _build_name_templates(label, *names)
    for label, (title, version) in _GNU_LICENCES.items():
        notice = (
            f"is free software: you can redistribute it and/or modify it under the terms of the {title} "
            f"as published by the Free Software Foundation, either version {version} of the License"
        )
        templates.append(LicenceTemplate(label, notice, (title, f"version {version}")))
        templates += _build_name_templates(
            label, f"{title}, version {version}", f"{title} v{version}"
        )
    for code, title in _CREATIVE_COMMONS.items():
        for version in "3.0", "4.0":
            templates += _build_name_templates(
                f"cc-{code}-{version}",
                f"CC {code} {version}",
                f"Creative Commons {title} {version}",
            )
    return templates
