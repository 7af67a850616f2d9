"""Reference texts that the licence scanner uses for training and template matching."""

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """A licence family: its licence names, their SPDX IDs, and sentences from their standard notices."""

    names: tuple[str, ...] = ()
    ids: tuple[str, ...] = ()
    sentences: tuple[str, ...] = ()


FAMILIES = {
    "agpl": LicenceFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL license"), ("AGPL-3.0",)
    ),
    "apache": LicenceFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache 2.0 license",
            "Apache Software License",
        ),
        ("Apache-2.0",),
        (
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
        ),
    ),
    "bsd": LicenceFamily(
        (
            "BSD License",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "BSD-style license",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer",
        ),
    ),
    "cc-by": LicenceFamily(("CC BY", "Creative Commons Attribution"), ("CC-BY-4.0",)),
    "cc-by-nc": LicenceFamily(
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
        ),
        ("CC-BY-NC-4.0",),
    ),
    "cc-by-nd": LicenceFamily(
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"), ("CC-BY-ND-4.0",)
    ),
    "cc-by-sa": LicenceFamily(
        ("CC BY-SA", "Creative Commons Attribution-ShareAlike"), ("CC-BY-SA-4.0",)
    ),
    "gpl": LicenceFamily(
        ("GNU General Public License", "GNU GPL", "GPL license"),
        ("GPL-2.0", "GPL-3.0"),
        ("GNU General Public License as published by the Free Software Foundation",),
    ),
    "isc": LicenceFamily(
        ("ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ),
    ),
    "lgpl": LicenceFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL license",
        ),
        ("LGPL-2.1", "LGPL-3.0"),
        (
            "GNU Lesser General Public License as published by the Free Software Foundation",
        ),
    ),
    "mit": LicenceFamily(
        ("MIT License", "MIT-style license", "Expat License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software",
        ),
    ),
    "mpl": LicenceFamily(
        ("Mozilla Public License", "MPL 2.0"),
        ("MPL-2.0",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
    ),
    "proprietary": LicenceFamily(
        sentences=(
            "All rights reserved",
            "Proprietary and confidential",
            "Unauthorized copying of this file is strictly prohibited",
            "No part of this publication may be reproduced without prior written permission",
        )
    ),
    "public-domain": LicenceFamily(
        ("CC0 1.0 Universal", "CC0 license", "Creative Commons Zero"),
        ("CC0-1.0", "Unlicense"),
        (
            "free and unencumbered software released into the public domain",
            "dedicated to the public domain",
        ),
    ),
}

# Templates for text that grants a licence, and for text that only mentions one.
GRANT_TEMPLATES = (
    "Licensed under the {}",
    "Licensed under {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under a {}",
    "Text is available under the {}",
    "Use of this source code is governed by the {}",
    "Copyright the authors. All rights reserved. Licensed under the {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}",
)
VERSIONS = ("", " 4.0", ", version 3", "", " 2.0", " 4.0 International License", " 1.0")
SPDX_TAG = "SPDX-License-Identifier: {}"
MENTION_TEMPLATES = (
    "What is the difference between the {} and others",
    "The article explains the history of the {}",
)

# Name patterns for unlisted licences. The placeholder represents any out-of-vocabulary word.
PLACEHOLDER = "other"
UNLISTED_NAMES = tuple(
    f"{PLACEHOLDER} {suffix}"
    for suffix in ("License", "Public License", "Software License")
)

# Negative examples that use licence vocabulary in unrelated contexts.
HARD_NEGATIVES = (
    "They renewed their driving license",
    "A licensed nurse was available under the new plan",
    "The general public has no rights to the reserved seats",
    "Human rights apply to all",
    "The prisoner was released under the terms of the agreement",
    "Permission was granted to build on the commons",
    "The new version of the software is free of charge",
)

# Stop words: too common to be informative, either alone or paired with each other.
FUNCTION_WORDS = (
    "a an and any are as be by can for has in into is it may no of on or that the their they this to was what with you"
).split()
