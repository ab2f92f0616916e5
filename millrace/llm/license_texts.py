"""Licence notices to look for, as their publishers word them.

Words in braces tell a licence from its relatives; a notice without them is of another licence.
"""

#: Names of licences as a sentence gives them.
_NAMES = {
    "MIT": "the {MIT} License",
    "ISC": "the {ISC} License",
    "Zlib": "the {zlib} License",
    "Unlicense": "the {Unlicense}",
    "BSL-1.0": "the {Boost} Software License, Version {1.0}",
    "Artistic-2.0": "the {Artistic} License {2.0}",
    "CC0-1.0": "{CC0 1.0}",
    **{f"BSD-{n}-Clause": f"the {{BSD {n}-Clause}} License" for n in (2, 3, 4)},
    **{f"Apache-{v}": f"the {{Apache}} License, Version {{{v}}}" for v in ("1.0", "1.1", "2.0")},
    **{f"MPL-{v}": f"the {{Mozilla}} Public License, version {{{v}}}" for v in ("1.0", "1.1", "2.0")},
    **{f"EPL-{v}": f"the {{Eclipse}} Public License, version {{{v}}}" for v in ("1.0", "2.0")},
}

#: Licences of the GNU project and their versions.
_GNU = {
    **{f"GPL-{v}.0": ("GNU General Public License", v) for v in "123"},
    "LGPL-2.0": ("GNU {Library} General Public License", "2"),
    "LGPL-2.1": ("GNU {Lesser} General Public License", "2.1"),
    "LGPL-3.0": ("GNU {Lesser} General Public License", "3"),
    "AGPL-3.0": ("GNU {Affero} General Public License", "3"),
}
_NAMES |= {key: f"the {name}, version {{{version}}}" for key, (name, version) in _GNU.items()}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
_NAMES |= {f"CC-{kind}-{v}": f"CC {{{kind} {v}}}" for kind in _CREATIVE_COMMONS for v in _CC_VERSIONS}

_FRAMES = ("Licensed under", "Released under", "This work is licensed under")

_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the
{} as published by the Free Software Foundation, """

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""
_BSD_ADVERTISING = """ All advertising materials mentioning features or use of this software must display the
following acknowledgement: This product includes software developed by the organization."""
_BSD_NAMES = """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

#: The wordings of each notice.
LICENSE_TEXTS = {
    **{f"{key} notice": [f"{frame} {name}." for frame in _FRAMES] for key, name in _NAMES.items()},
    **{
        f"CC-{kind}-{v}": [f"This work is licensed under a Creative Commons {{{name} {v}}} {scope} License."]
        for kind, name in _CREATIVE_COMMONS.items()
        for v, scope in _CC_VERSIONS.items()
    },
    **{f"{key}-only": [f"{_GNU_GRANT.format(name)}version {{{v}}}."] for key, (name, v) in _GNU.items()},
    **{
        f"{key}-or-later": [f"{_GNU_GRANT.format(name)}either version {{{v}}} of the License, or (at your option) any later version."]
        for key, (name, v) in _GNU.items()
    },
    "MIT": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software."""],
    "MIT-0": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so."""],
    "ISC": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""],
    "0BSD": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted."""],
    "BSD-2-Clause": [_BSD],
    "BSD-3-Clause": [_BSD + _BSD_NAMES],
    "BSD-4-Clause": [_BSD + _BSD_ADVERTISING + _BSD_NAMES],
    "Apache-2.0": ["""Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""],
    "MPL-1.1": ["""The contents of this file are subject to the {Mozilla} Public License Version {1.1} (the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/"""],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
    "Unlicense": ["""This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""],
}
