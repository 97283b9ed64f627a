"""Sentences by which the text of a license is known, also where its name is missing.

Each is a pattern over lower-case words joined by single spaces, with a word that every match holds.
"""

#: Label, keyword and pattern.
SENTENCES = (
    # permissive licenses
    ("mit", "obtaining", "to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "sublicense", "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies"),
    ("mit", "substantial", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("x11", "advertising", r"except as contained in this notice the names? of (?:\S+ ){1,15}shall not be used in advertising or otherwise to promote"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("ncsa", "disclaimers", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimers"),
    ("isc", "fee", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "regard", "the authors? disclaims? all warranties with regard to this software"),
    ("hpnd", "documentation", "permission to use copy modify and distribute this software and its documentation for any purpose"),
    ("postgresql", "agreement", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "contributors", "this software is provided by the (?:copyright holders|regents|authors?) and contributors as is"),
    ("bsd-3-clause", "endorse", r"neither the names? of (?:\S+ ){1,15}nor the names of its contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("apache", "apache", "this product includes software developed (?:by|at) the apache (?:software foundation|group)"),
    ("apache-1.1", "redistribution", "the end user documentation included with the redistribution if any must include the following acknowledge?ment"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "basis", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-2.0", "irrevocable", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("apache-2.0", "prominent", "you must cause any modified files to carry prominent notices stating that you changed the files"),
    ("bsl-1.0", "organization", "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("bsl-1.0", "executable", "solely in the form of machine executable object code generated by a source language processor"),
    ("zlib", "liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    ("libpng", "png", "the png reference library is supplied as is"),
    ("ijg", "jpeg", "this software is based in part on the work of the independent jpeg group"),
    ("freetype", "freetype", r"portions of this software are copyright (?:\S+ ){1,8}the freetype project"),
    ("unicode", "files", "to any person obtaining a copy of (?:the unicode )?data files and any associated documentation the data files or (?:unicode )?software"),
    ("openssl", "openssl", "this product includes software developed by the openssl project"),
    ("ssleay", "cryptographic", "this product includes cryptographic software written by eric young"),
    ("php", "php", "this product includes php software freely available from"),
    ("psf", "psf", "psf hereby grants licensee a non ?exclusive royalty free world wide license"),
    ("perl", "perl", "you (?:can|may) redistribute it and or modify it under the same terms as perl itself"),
    ("artistic-1.0", "semblance", "the copyright holder maintains some semblance of artistic control over the development of the package"),
    ("artistic-2.0", "establishes", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("w3c", "title", "title to copyright in this software and any associated documentation will at all times remain with copyright holders"),
    ("upl", "lrgrwrks", "listed in the lrgrwrks txt file"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "stuff", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blueoak", "infringe", "each contributor licenses you to do everything with this software that would otherwise infringe that contributor s copyright in it"),
    ("mulan", "mulan", "licensed under mulan psl v ?[12]"),
    ("fsfap", "royalty", "with or without modification are permitted in any medium without royalty provided the copyright notice and this notice are preserved"),
    ("fsful", "unlimited", "the free software foundation gives unlimited permission to copy"),
    # given to the public
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("unlicense", "dedicate", "the author or authors of this software dedicate any and all copyright interest in the software to the public domain"),
    ("wtfpl", "verbatim", "to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed"),
    ("cc0", "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders"),
    ("cc0", "waived", r"to the extent possible under law (?:\S+ ){1,15}waived all copyright and related or neighboring rights"),
    ("pddl", "dedication", "made available under the public domain dedication and license"),
    # licenses that bind what is built on a work
    ("gnu-gpl", "redistribute", "is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gnu-gpl", "received", "you should have received a copy of the gnu general public license"),
    ("gnu-gpl-1.0", "mercy", "the license agreements of most software companies try to keep users at the mercy of those companies"),
    ("gnu-gpl-2.0", "foundation", "gnu general public license as published by the free software foundation either version 2"),
    ("gnu-gpl-2.0", "freedom", "designed to take away your freedom to share and change it by contrast the gnu general public license is intended"),
    ("gnu-gpl-3.0", "foundation", "gnu general public license as published by the free software foundation either version 3"),
    ("gnu-gpl-3.0", "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl", "received", "you should have received a copy of the gnu (?:lesser|library) general public license"),
    ("lgpl-2.0", "foundation", "gnu library general public license as published by the free software foundation either version 2"),
    ("lgpl-2.1", "foundation", "gnu lesser general public license as published by the free software foundation either version 2 1"),
    ("lgpl-2.1", "freedom", "designed to take away your freedom to share and change it by contrast the gnu general public licenses are intended"),
    ("lgpl-3.0", "foundation", "gnu lesser general public license as published by the free software foundation either version 3"),
    ("lgpl-3.0", "incorporates", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("agpl", "received", "you should have received a copy of the gnu affero general public license"),
    ("agpl-3.0", "foundation", "gnu affero general public license as published by the free software foundation either version 3"),
    ("agpl-3.0", "cooperation", "specifically designed to ensure cooperation with the community in the case of network server software"),
    ("agpl-3.0", "remote", "remote network interaction use with the gnu general public license"),
    ("gfdl", "document", "to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gfdl", "invariant", "with no invariant sections(?: with)? no front cover texts and(?: with)? no back cover texts"),
    ("classpath-exception", "statically", "linking this library statically or dynamically with other modules is making a combined work based on this library"),
    ("gcc-exception", "runtime", "to propagate a work of target code formed by combining the runtime library with independent modules"),
    ("autoconf-exception", "autoconf", "that contains a configuration script generated by autoconf"),
    ("font-exception", "unaltered", "embed this font or unaltered portions of this font into the document"),
    ("llvm-exception", "compiling", "if as a result of your compiling your source code portions of this software are embedded into an object form"),
    ("mpl-1.1", "contents", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-1.1", "initial", "the initial developer of the original code is"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("cddl", "cddl", "include this cddl header in each file"),
    ("epl", "accompanying", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("epl", "accompanying", "the accompanying program is provided under the terms of this eclipse public license"),
    ("cpl", "accompanying", "the accompanying program is provided under the terms of this common public license"),
    ("eupl", "eupl", "licen[cs]ed under the eupl"),
    ("cecill", "french", "governed by the cecill(?: [bc])? license under french law"),
    ("lppl", "latex", "this work may be distributed and or modified under the conditions of the latex project public license"),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    ("sleepycat", "accompanied", "redistributions in any form must be accompanied by information on how to obtain complete source code"),
    ("ms-rl", "recipients", "that contains code from the software in source code or binary format you must provide recipients the source code"),
    ("ofl", "font", "this font software is licensed under the sil open font license"),
    ("ofl", "font", "neither the font software nor any of its individual components in original or modified versions may be sold by itself"),
    ("odbl", "database", "made available under the open database license"),
    # works and data under a public license
    ("creative-commons", "creative", "(?:licensed|made available|released|published|available) under (?:a|the) creative commons"),
    ("creative-commons", "exercising", "by exercising the licensed rights defined below you accept and agree to be bound"),
    ("creative-commons", "creativecommons", "https? (?:www )?creativecommons org (?:licenses|publicdomain)"),
    ("creative-commons", "credit", "you must give appropriate credit provide a link to the license and indicate if changes were made"),
    ("creative-commons", "beyond", "permissions beyond the scope of this license may be available at"),
    ("share-alike", "remix", "if you remix transform or build upon the material you must distribute your contributions under the same license"),
    ("no-derivatives", "remix", "if you remix transform or build upon the material you may not distribute the modified material"),
    ("non-commercial", "commercial", "you may not use (?:the|this) (?:material|work) for commercial purposes"),
    # limits on use
    ("sspl-1.0", "functionality", "if you make the functionality of the program or a modified version available to third parties as a service"),
    ("busl-1.1", "licensor", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("busl-1.1", "anniversary", "the fourth anniversary of the first publicly available distribution of a specific version"),
    ("elastic-2.0", "hosted", "you may not provide the software to third parties as a hosted or managed service"),
    ("elastic-2.0", "circumvent", "you may not move change disable or circumvent the license key functionality in the software"),
    ("commons-clause", "sell", "the license does not grant to you the right to sell the software"),
    ("llama", "llama", r"licensed under the llama \d(?: \d)? community license"),
    ("proprietary", "disassemble", "(?:decompile reverse engineer|reverse engineer decompile)(?: or)? disassemble"),
    ("proprietary", "estoppel", "no license express or implied by estoppel or otherwise to any intellectual property rights? is granted"),
    ("proprietary", "treaties", "protected by copyright laws? and international (?:copyright )?treaties"),
    ("proprietary", "unpublished", "this is unpublished proprietary source code"),
    ("no-redistribution", "broadcast", "may not be published broadcast rewritten or redistributed"),
    ("no-redistribution", "retrieval", "stored in a retrieval system or transmitted in any form or by any means"),
    ("terms", "agree", "by (?:accessing|using) this (?:site|website|service) you agree to"),
    ("as-is", "merchantability", "the warranties of merchantability fitness for a particular purpose and non ?infringement"),
    ("as-is", "consequential", "be liable for any direct indirect incidental special exemplary or consequential damages"),
)
