"""Names and standard wording of common licence families, as published by their maintainers."""

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


def _build_gnu_family(name: str, acronym: str) -> LicenceFamily:
    grant = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation"
    )
    versions = (f"{acronym}v2", f"{acronym}v3", f"{acronym}-2", f"{acronym}-3")
    return LicenceFamily(
        (name, f"GNU {acronym}", f"{acronym} license", *versions), (grant,)
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    return LicenceFamily(
        tuple(
            name
            for code, terms in variants
            for name in (f"CC {code}", f"Creative Commons {terms}")
        )
    )


FAMILIES = {
    "AGPL": _build_gnu_family("GNU Affero General Public License", "AGPL"),
    "Apache": LicenceFamily(
        ("Apache License", "Apache-2.0", "Apache Software License"),
        (
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenceFamily(
        ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer",
        ),
    ),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "GPL": _build_gnu_family("GNU General Public License", "GPL"),
    "ISC": LicenceFamily(
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    "LGPL": _build_gnu_family("GNU Lesser General Public License", "LGPL"),
    "MIT": LicenceFamily(
        ("MIT License", "Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software",
        ),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    "proprietary": LicenceFamily(
        (),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Todos los derechos reservados",
            "Tous droits réservés",
            "No part of this publication may be reproduced or transmitted in any form or by any means without the "
            "prior written permission of the publisher",
        ),
    ),
    "public-domain": LicenceFamily(
        (
            "CC0 1.0",
            "Creative Commons Zero",
            "Public Domain Dedication",
            "the Unlicense",
        ),
        (
            "This is free and unencumbered software released into the public domain",
            "dedicated to the public domain",
        ),
    ),
}

# Licence notice templates, and the version suffixes that can follow a licence name.
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "This file is distributed under the terms of the {}",
    "Content is available under {} unless otherwise noted",
    "Use of this source code is governed by a {} that can be found in the LICENSE file",
    "License: {}",
    "SPDX-License-Identifier: {}",
)
VERSIONS = (
    "",
    "",
    ", Version 2.0",
    ", version 3",
    " 3.0 or later",
    " 4.0",
    " 4.0 International License",
)

# Training examples for the unknown class: other licence names, and hard negatives that resemble a notice.
OTHER_LICENCE_NAMES = (
    "Artistic License",
    "Boost Software License",
    "Eclipse Public License",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "Open Font License",
    "commercial license agreement",
    "license",
)
HARD_NEGATIVES = (
    "A driving license is required for all vehicles on public roads",
    "All seats are reserved, and the rights of passengers are listed below",
    "Apache helicopters flew over the valley",
    "Creative writing is taught in the commons",
    "Permission is granted to leave early",
    "She studied at MIT and wrote software for BSD and GNU systems",
    "The general public may enter free of charge",
    "The domain is reserved for public use",
)
