"""Text templates for detecting common licences, labelled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence identifier and one variant of its notice text."""

    license: str
    text: str


_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_NO_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

# Common short notices, and the grant clauses from the full licence texts.
_LICENSE_TEXTS = {
    "MIT": (
        "under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", _BSD_CONDITIONS),
    "BSD-3-Clause": ("BSD 3-Clause License", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT),
    "ISC": (
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
}

# GNU licences: SPDX identifier -> (variant, version).
_GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Creative Commons 4.0 licences: short code -> full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_license_texts(variant: str, version: str) -> tuple[str, ...]:
    name = f"GNU {variant} Public License"
    publisher_clause = "as published by the Free Software Foundation"
    return (
        f"{name}, version {version}",
        f"{name} {publisher_clause}, either version {version}",
    )


def _build_common_templates() -> tuple[LicenseTemplate, ...]:
    texts_by_license = _LICENSE_TEXTS | {
        name: _gnu_license_texts(*args) for name, args in _GNU.items()
    }
    for code, name in _CREATIVE_COMMONS.items():
        texts_by_license[f"CC-{code}-4.0"] = (
            f"CC {code} 4.0",
            f"Creative Commons {name} 4.0",
        )
    templates = (
        LicenseTemplate(spdx_id, text)
        for spdx_id, texts in texts_by_license.items()
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
    )
    return *templates, LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved"
    )


COMMON_TEMPLATES = _build_common_templates()
