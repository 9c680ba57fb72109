"""Wordings by which texts name their license.

Each license has its short notices, its standard header, and the passages that open its full text. Passages
are cut so that two licenses share fewer runs of words than a match takes.
"""

from __future__ import annotations


def _gnu(name: str, version: str) -> tuple[str, ...]:
    """The standard headers and short notices of a GNU license."""
    return (
        f"terms of the {name} as published by the Free Software Foundation, either version {version} of the License",
        f"terms of the {name} as published by the Free Software Foundation; version {version} of the License",
        f"under the {name}, version {version}",
        f"under the {name} v{version}",
        f"of the {name}, version {version}",
        f"of the {name} v{version}",
    )


def _creative_commons(code: str, name: str) -> tuple[str, ...]:
    """The notices of a Creative Commons license, and the opening of its full text."""
    return (
        f"Licensed under CC {code} 4.0.",
        f"is licensed under CC {code} 4.0",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"licensed under the Creative Commons {name} 4.0 International License",
        f"terms and conditions of this Creative Commons {name} 4.0 International Public License",
    )


def _named(*names: str) -> tuple[str, ...]:
    """Short notices with any of some names."""
    return tuple(f"{how} under the {name}" for name in names for how in ("licensed", "released", "distributed", "available"))


NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.", *_named("Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"),
        "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
    ),
    "MIT": ("Released under the MIT License.", *_named("MIT License")),
    "MIT-grant": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",),
    "ISC": (*_named("ISC License"),
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that"),
    # What all BSD licenses begin with; the passage behind the second condition tells them apart.
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "BSD-2-Clause": ("materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY",
                     *_named("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License")),
    "BSD-3-Clause": (
        "contributors may be used to endorse or promote products derived from this software without specific prior written permission. THIS SOFTWARE",
        *_named("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    ),
    "GPL-2.0": (*_gnu("GNU General Public License", "2"), "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    "GPL-3.0": (*_gnu("GNU General Public License", "3"),
                "GNU GENERAL PUBLIC LICENSE Version 3, 29 June"),
    "LGPL-2.1": (*_gnu("GNU Lesser General Public License", "2.1"), "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    "LGPL-3.0": (*_gnu("GNU Lesser General Public License", "3"), "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June"),
    "AGPL-3.0": (*_gnu("GNU Affero General Public License", "3"), "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                *_named("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"), "Mozilla Public License Version 2.0 1. Definitions"),
    "CC0-1.0": (*_named("CC0 1.0 Universal"), "Creative Commons Legal Code CC0 1.0 Universal", "dedicated to the public domain under CC0",
                "has waived all copyright and related or neighboring rights to"),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}
