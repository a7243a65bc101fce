"""Common public licence notices as (label, template) pairs. See ``licenses`` for the template syntax."""

# Phrases that identify a licence regardless of context. Their occurrences are counted and reported.
BASE_PHRASES = (
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_GNU_NOTICE = "GNU {} Public License [[as published by the Free Software Foundation]] [[either]] version {}"
_BSD_OPENING = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: <<bullet 0-1>> Redistributions of source code must retain the [[above]] copyright
    notice, this list of conditions and the following disclaimer. <<bullet 0-1>> Redistributions in binary form must
    reproduce the [[above]] copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY <<holder 1-12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'

TEMPLATES = (
    (
        "mit",
        """[[MIT License]] [[Copyright <<holder 1-20>>]] Permission is hereby granted, free of charge, to any person
        obtaining a copy of this <<work 1-3>> and associated documentation files [[(the "Software")]], to deal in the
        <<work 1-3>> without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the <<work 1-3>>, and to permit persons to whom the <<work 2-4>>
        furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
        [[(including the next paragraph)]] shall be included in all copies or substantial portions""",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "apache-2",
        """Licensed under the Apache [[Software]] License, [[Version]] 2.0 [[(the "License")]]
        [[you may not use this <<work 1-3>> except in compliance with the License]]""",
    ),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    ("bsd-2-clause", f"{_BSD_OPENING} {_BSD_DISCLAIMER}"),
    (
        "bsd-3-clause",
        f"""{_BSD_OPENING} <<bullet 0-1>> Neither the name of <<holder 1-12>> nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.
        {_BSD_DISCLAIMER}""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and [[/or]] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    ("gpl-2", _GNU_NOTICE.format("General", 2)),
    ("gpl-3", _GNU_NOTICE.format("General", 3)),
    ("lgpl-2.1", _GNU_NOTICE.format("Lesser General", 2.1)),
    ("lgpl-3", _GNU_NOTICE.format("Lesser General", 3)),
    ("agpl-3", _GNU_NOTICE.format("Affero General", 3)),
    (
        "mpl-2",
        "subject to the terms of the Mozilla Public License, [[v.]] [[version]] 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered <<work 1-2>> released into the public domain",
    ),
    ("cc0", "[[Creative Commons]] CC0 1.0 [[Universal]]"),
    ("cc-by", "Creative Commons Attribution 4.0 [[International]] [[Public]] License"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike <<version 0-4>> License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial <<version 0-5>> License"),
    ("all-rights-reserved", "[[Copyright <<holder 1-12>>]] All rights reserved"),
)
