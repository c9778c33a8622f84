"""Wordings of licence notices that documents are searched for, by SPDX identifier and kind.

A statement names a licence in one short phrase, for which there are many usual wordings. Headers and permissions are
longer passages, and texts are whole licences.
"""

from __future__ import annotations

from importlib import resources

#: What comes before the name of a licence. Any other verb does too, but then the statement starts after it.
_VERBS = ("", "licensed ", "released ", "distributed ", "redistributed ", "available ", "published ", "provided ", "issued ")
_LINKS = ("under ", "under the ", "under a ", "under an ", "under the terms of ", "under the terms of the ", "under the terms of a ",
          "under the terms and conditions of the ")


def _gnu(long: str, short: str, version: str) -> list[str]:
    """Names of a version of a GNU licence."""
    names = [name for full in (f"GNU {long} Public License", f"{long} Public License", f"GNU {short}", short)
             for name in (f"{full} version {version}", f"{full} v {version}", f"{full} v{version}", f"{full} {version}", f"version {version} of the {full}")]
    names += [f"GNU {long} Public License ({short}) version {version}", f"GNU {short}v{version}", f"{short}v{version}"]
    return names + ([name.replace(version, f"{version}.0") for name in names] if "." not in version else [])


def _creative_commons(long: str, short: str, version: str) -> list[str]:
    return [f"CC {short} {version}", f"CC {short} {version} License", f"Creative Commons {short} {version}", f"Creative Commons {short} {version} License",
            *[f"Creative Commons {long} {version}{place}{end}" for place in ("", " International", " Unported") for end in ("", " License", " Public License")]]


#: Names of licences as statements use them. Those without a version stand for any.
_NAMES = {
    "Apache-2.0": [f"Apache {name}" for name in ("License, Version 2.0", "License 2.0", "License v2.0", "License v2", "License, Version 2", "2.0 License", "2.0", "2 License",
                                                 "Software License 2.0", "Software License, Version 2.0")],
    "MIT": ["MIT License", "MIT", "MIT/X11 License", "MIT (Expat) License", "MIT Open Source License", "Expat License", "X11 License"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL"],
    "GPL-2.0": _gnu("General", "GPL", "2"),
    "GPL-3.0": _gnu("General", "GPL", "3"),
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"],
    "LGPL-2.1": _gnu("Lesser General", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser General", "LGPL", "3"),
    "AGPL": ["GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL"],
    "AGPL-3.0": _gnu("Affero General", "AGPL", "3"),
    "MPL-2.0": [f"{name} {version}" for name in ("Mozilla Public License", "MPL") for version in ("2.0", "version 2.0", "v. 2.0", "v2.0")],
    "EPL-2.0": [f"{name} {version}" for name in ("Eclipse Public License", "EPL") for version in ("2.0", "version 2.0", "v. 2.0", "v2.0")],
    "ISC": ["ISC License", "ISC"],
    "BSD": ["BSD License", "BSD-style License", "BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License", "BSD 2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License", "BSD 3-Clause"],
    "BSL-1.0": ["Boost Software License", "Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0", "Creative Commons CC0 1.0 Universal"],
} | {f"CC-{short}-{version}": _creative_commons(long, short, version) for version in ("4.0", "3.0") for short, long in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()}


def _statements(licence: str, names: list[str]) -> list[str]:
    """A name of one word needs a verb: "under MIT" may mean the institute."""
    spelled = dict.fromkeys(s for name in names for s in (name, name.replace("License", "Licence")))
    return [f"SPDX-License-Identifier: {licence}", f"License: {licence}", *[verb + link + name for name in spelled for link in _LINKS for verb in _VERBS if verb or " " in name]]


#: One wording, or several, for each notice.
NOTICES: dict[str, str | list[str]] = {f"{licence} statement": _statements(licence, names) for licence, names in _NAMES.items()} | {
    "All rights reserved": ["All rights reserved", "All rights are reserved", "Alle Rechte vorbehalten", "Tous droits réservés",
                            "Todos los derechos reservados", "Tutti i diritti riservati", "Todos os direitos reservados"],
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or "
        "agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License."),
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software."),
    "GPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "BSD redistribution": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met"),
    "GPL-2.0 header": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    "LGPL-2.1 header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    "LGPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "AGPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "AGPL-3.0 network clause": (
        "Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all "
        "users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to "
        "receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server at no "
        "charge, through some standard or customary means of facilitating copying of software."),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies."),
    "Zlib permission": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, subject to the following restrictions"),
} | {f"{file.name.removesuffix('.txt')} text": file.read_text("utf-8")
     for file in sorted(resources.files("salespulse.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name)}
