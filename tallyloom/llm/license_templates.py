"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. ``license`` is the SPDX identifier, where one exists."""

    license: str
    text: str


# Common one-line notices, plus the opening grant or standard header of each license.
LICENSE_TEMPLATES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved."),
    LicenseTemplate("all-rights-reserved", "Alle Rechte vorbehalten."),
    LicenseTemplate("all-rights-reserved", "Tous droits réservés."),
    LicenseTemplate("all-rights-reserved", "Todos los derechos reservados."),
    LicenseTemplate("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer.",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission.",
    ),
    LicenseTemplate("CC-BY-4.0", "Licensed under CC BY 4.0"),
    LicenseTemplate("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    LicenseTemplate("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    LicenseTemplate(
        "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"
    ),
    LicenseTemplate("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    LicenseTemplate(
        "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "GPL-2.0", "licensed under the GNU General Public License, version 2"
    ),
    LicenseTemplate(
        "GPL-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation; either version 2 of the License, or (at"
        " your option) any later version.",
    ),
    LicenseTemplate(
        "GPL-3.0", "licensed under the GNU General Public License, version 3"
    ),
    LicenseTemplate(
        "GPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation, either version 3 of the License, or (at"
        " your option) any later version.",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate("MIT", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
