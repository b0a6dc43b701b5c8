"""Templates for common public licenses, written in the markup of :mod:`~patronlens.llm.template_automaton`."""

from typing import Literal, NamedTuple

Evidence = Literal["mention", "notice", "text"]
# Confidence that a license applies, by evidence type: its name, a notice that it applies, or the license text itself.
CONFIDENCE: dict[Evidence, float] = {"mention": 0.4, "notice": 0.8, "text": 1.0}


class Template(NamedTuple):
    """A pattern that assigns a license ``label`` to matching text."""

    label: str
    evidence: Evidence
    markup: str


MENTIONS = [
    Template("mit", "mention", "MIT License"),
    Template("apache", "mention", "Apache License"),
    Template("gpl", "mention", "General Public License"),
]

_LICENSED_UNDER_PATTERN = """{licensed|licenced|released|distributed|published|provided|available} under [the terms [and conditions] of]
    [the|a|an]"""
_LICENSE_PATTERN = "{license|licence}"
_VERSION_PATTERN = "[[version|v] {1|2|3|4} [{0|1|5}]]"

# Maps each label to the license's name pattern in notices and its identifier in SPDX tags.
_LICENSE_NAMES = {
    "mit": (f"{{MIT|Expat}} {_LICENSE_PATTERN}", "MIT"),
    "apache": (
        f"Apache {{[Software] {_LICENSE_PATTERN} {_VERSION_PATTERN}|2.0}}",
        "Apache-2.0",
    ),
    "gpl": (
        f"[GNU] {{General Public {_LICENSE_PATTERN}|GPL|GPLv2|GPLv3}} {_VERSION_PATTERN}",
        "GPL",
    ),
    "lgpl": (
        f"[GNU] {{{{Lesser|Library}} General Public {_LICENSE_PATTERN}|LGPL|LGPLv2|LGPLv3}} {_VERSION_PATTERN}",
        "LGPL",
    ),
    "agpl": (
        f"[GNU] {{Affero General Public {_LICENSE_PATTERN}|AGPL|AGPLv3}} {_VERSION_PATTERN}",
        "AGPL",
    ),
    "bsd": (
        f"[{{new|modified|simplified|{{2|3}}-clause}}] BSD [{{2|3}}-Clause|style] {_LICENSE_PATTERN}",
        "BSD",
    ),
    "isc": (f"ISC {_LICENSE_PATTERN}", "ISC"),
    "mpl": (f"{{Mozilla Public {_LICENSE_PATTERN}|MPL}} {_VERSION_PATTERN}", "MPL"),
    "unlicense": ("Unlicense", "Unlicense"),
    "cc0": ("{CC0|Creative Commons {Zero|CC0}}", "CC0"),
}
# Name patterns for the terms a Creative Commons license can add to Attribution, keyed by abbreviation.
_CC_TERMS = {
    "nc": "{NonCommercial|Non-Commercial}",
    "nd": "{NoDerivatives|NoDerivs|No Derivatives}",
    "sa": "{ShareAlike|Share-Alike}",
}
_CC_LABELS = ["cc-by", "cc-by-sa", "cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd"]


def _build_cc_name_and_tag(label: str) -> tuple[str, str]:
    terms = " ".join(_CC_TERMS[term] for term in label.split("-")[2:])
    return f"{{{label}|Creative Commons Attribution {terms}}} {_VERSION_PATTERN}", label


def _build_gnu_header(variant: str) -> str:
    return f"""is free software: you can redistribute it and/or modify it under the terms of the GNU {variant} General
        Public License [version <number:2>] as published by the Free Software Foundation
        [either version <number:2> [of the License] or (at your option) any later version]"""


# Standard license headers and permission grants.
_MIT = """[Copyright <holder:30>] Permission is hereby granted, free of charge, to any person obtaining a copy of
    <work:15> to deal in the {Software|Materials} without restriction, including [without limitation] the rights to
    use, copy, modify, merge, publish, distribute, {sublicense|sub-license}, and/or sell copies of the
    {Software|Materials}, and to permit persons to whom the {Software is|Materials are} furnished to do so, subject to
    the following conditions: The above copyright notice and this permission notice [(including the next paragraph)]
    shall be included in all copies or substantial portions of the {Software|Materials}."""
_ISC = """[Copyright <holder:30>] Permission to use, copy, modify, and[/or] distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear
    in all copies."""
_BSD = """[Copyright <holder:30>] Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: <bullet:1> Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer. <bullet:1> Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use <work:4> except in
    compliance with the License. [You may obtain a copy of the License]"""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. [If a copy of the MPL
    was not distributed with this {file|project}, You can obtain one]"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

_LICENSE_TEXTS = {
    "mit": _MIT,
    "isc": _ISC,
    "bsd": _BSD,
    "apache": _APACHE,
    "mpl": _MPL,
    "unlicense": _UNLICENSE,
    "gpl": _build_gnu_header(""),
    "lgpl": _build_gnu_header("{Lesser|Library}"),
    "agpl": _build_gnu_header("Affero"),
}

TEMPLATES = [
    *MENTIONS,
    *(
        Template(
            label,
            "notice",
            f"{_LICENSED_UNDER_PATTERN} {name}|SPDX-License-Identifier: {spdx_id}",
        )
        for label, (name, spdx_id) in (
            _LICENSE_NAMES
            | {label: _build_cc_name_and_tag(label) for label in _CC_LABELS}
        ).items()
    ),
    Template("all-rights-reserved", "notice", "All rights reserved"),
    *(Template(label, "text", markup) for label, markup in _LICENSE_TEXTS.items()),
]
