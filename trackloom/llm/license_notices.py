"""Default license names and notice templates for license detection."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice template. Licenses in a `family` have similar wording, so only the best match counts."""

    label: str
    family: str
    text: str


# Maps license names, matched as exact phrases anywhere in a text, to their labels.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_GRANT = (
    "free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License"
    " as published by the Free Software Foundation"
)

# The opening words of each license's standard notice, plus common one-line statements.
NOTICES = (
    Notice("gpl", "gnu", _GNU_GRANT.format("General")),
    Notice("lgpl", "gnu", _GNU_GRANT.format("Lesser General")),
    Notice("agpl", "gnu", _GNU_GRANT.format("Affero General")),
    Notice("gpl", "gnu", "licensed under the GNU General Public License"),
    Notice("lgpl", "gnu", "GNU Lesser General Public License"),
    Notice("agpl", "gnu", "GNU Affero General Public License"),
    Notice("apache", "apache", "Licensed under the Apache License, Version 2.0"),
    Notice("mit", "mit", "released under the MIT License"),
    Notice(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction",
    ),
    Notice(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ),
    Notice(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted",
    ),
    Notice(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    Notice(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Notice("cc0", "cc0", "CC0 1.0 Universal"),
    Notice("cc-by", "cc", "Creative Commons Attribution 4.0 International License"),
    Notice("cc-by-sa", "cc", "Creative Commons Attribution-ShareAlike"),
    Notice("cc-by-nc", "cc", "Creative Commons Attribution-NonCommercial"),
    Notice("cc-by-nd", "cc", "Creative Commons Attribution-NoDerivatives"),
    Notice("cc-by-sa", "cc", "CC BY-SA"),
    Notice("cc-by-nc", "cc", "CC BY-NC"),
    Notice("cc-by-nd", "cc", "CC BY-ND"),
    Notice("all-rights-reserved", "reserved", "All rights reserved"),
)
