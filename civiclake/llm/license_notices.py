"""Default phrases and notice templates for the license scan, mapped to license labels."""

# Phrases that match only as an exact sequence of consecutive words.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard notices of common licenses. Each matches any block that contains nearly all its words.
TEMPLATES = {
    "under the GNU Affero General Public License": "agpl-3",
    "All rights reserved": "all-rights-reserved",
    "under the Apache License, Version 2.0": "apache-2",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "under the BSD License": "bsd",
    (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ): "bsd",
    "CC BY 4.0": "cc-by",
    "Creative Commons Attribution License": "cc-by",
    "CC BY-NC 4.0": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial License": "cc-by-nc",
    "CC BY-ND 4.0": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives License": "cc-by-nd",
    "CC BY-SA 4.0": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike License": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "under the GNU General Public License, version 2": "gpl-2",
    "SPDX-License-Identifier: GPL-2.0": "gpl-2",
    "under the GNU General Public License, version 3": "gpl-3",
    "SPDX-License-Identifier: GPL-3.0": "gpl-3",
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted"
    ): "isc",
    "under the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
    "under the GNU Lesser General Public License, version 3": "lgpl-3",
    "under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files"
    ): "mit",
    "subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
