"""A small labelled table for the personal-data field: text, the part that is personal, its kind.

All people, numbers and keys here are made up.  Rows without a part show numbers that are harmless.
"""

EXAMPLES = [
    ("write to anna.berg@mail.example today", "anna.berg@mail.example", "email"),
    ("contact: j.doe7@corp.example.org please", "j.doe7@corp.example.org", "email"),
    ("reach me at li_wei@intranet for the keys", "li_wei@intranet", "email"),
    ("email root@localhost when it fails", "root@localhost", "email"),
    ("mail ops42@buildhost about the outage", "ops42@buildhost", "email"),
    ("logged in from 192.0.2.44 last night", "192.0.2.44", "ip"),
    ("the host 198.51.100.7 did not answer", "198.51.100.7", "ip"),
    ("address 203.0.113.250 was blocked", "203.0.113.250", "ip"),
    ("call +1 (202) 555-0143 after noon", "+1 (202) 555-0143", "phone"),
    ("telephone +44 20 7946 0018 for help", "+44 20 7946 0018", "phone"),
    ("phone 202-555-0171 or come by", "202-555-0171", "phone"),
    ("call 202-555-0108 tomorrow", "202-555-0108", "phone"),
    ("tel: 303-555-0119 in the evening", "303-555-0119", "phone"),
    ("paid with card 4111 1111 1111 1111 online", "4111 1111 1111 1111", "card"),
    ("card 5500-0000-0000-0004 was declined", "5500-0000-0000-0004", "card"),
    ('token = "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a"', "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a", "secret"),
    ('secret = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"', "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567", "secret"),
    ("api_key: 7d9e4c1b8a6f5e3d2c1b0a9f8e7d6c5b4a392817", "7d9e4c1b8a6f5e3d2c1b0a9f8e7d6c5b4a392817", "secret"),
    ("password = 5e884898da28047151d0e56f8dc62927", "5e884898da28047151d0e56f8dc62927", "secret"),
    ('TOKEN = "3C4D5E6F708192A3B4C5D6E7F8091A2B3C4D5E6F"', "3C4D5E6F708192A3B4C5D6E7F8091A2B3C4D5E6F", "secret"),
    ("password: Tr4vel!9xQ", "Tr4vel!9xQ", "secret"),
    ("his password: kWq82mLzp0 works", "kWq82mLzp0", "secret"),
    ("password = hgTrPwLmQz", "hgTrPwLmQz", "secret"),
    ("the password: 7mfq2x9wtb", "7mfq2x9wtb", "secret"),
    ("secret: Vb7Jq2LmX9sTz4KdR8wYp3NcH6gFa1Ue5oIiQ0Bk", "Vb7Jq2LmX9sTz4KdR8wYp3NcH6gFa1Ue5oIiQ0Bk", "secret"),
    ("we use qLw8/ZtR4+mNx2VbKj6PfHs9DcGy3TaEu7WoIr5 there", "qLw8/ZtR4+mNx2VbKj6PfHs9DcGy3TaEu7WoIr5", "secret"),
    ("it read aQzWsXeDcRfVtGbYhNuJmIkOlPqAzXsWcDeV again", "aQzWsXeDcRfVtGbYhNuJmIkOlPqAzXsWcDeV", "secret"),
    ("set sk_test_4fR9kLm2Xz7QpW1vBn8T first", "sk_test_4fR9kLm2Xz7QpW1vBn8T", "secret"),
    ("with XKEY7QZ2M4RT9WPL3VBN in it", "XKEY7QZ2M4RT9WPL3VBN", "secret"),
    ("use ghx_9aKd82LmQpZx71VbTrWe54YuNc03Jf here", "ghx_9aKd82LmQpZx71VbTrWe54YuNc03Jf", "secret"),
    ("call (202) 555-0125 at noon", "(202) 555-0125", "phone"),
    ("or dial (415) 555-0190.", "(415) 555-0190", "phone"),
    ("office (303) 555-0162, second floor", "(303) 555-0162", "phone"),
    ("password: required", "", ""),
    ("the key: patience", "", ""),
    ("token = none", "", ""),
    ("see figure (12) and table (340) there", "", ""),
    ("in (2019) 450-500 people came", "", ""),
    ("held on 2019-11-05 2020-06-17 and 2021-02-28", "", ""),
    ("due 2023-08-09 (1987) or 15,000 by 2022-12-30 at 09:15", "", ""),
    ("from 2018-04-21 to 2018-05-02, 11:20, 7.5 and 20,500", "", ""),
    ("sold 18,500 (1995) (2001) and 31,000 (1978) of them", "", ""),
    ("B7 2025-10-11 14c 2017-07-03 (2004) 2016-09-19", "", ""),
    ("licensed under version 2.0 of the terms", "", ""),
    ("see the terms, version 3.", "", ""),
    ("released as 4.0 in 2019", "", ""),
    ("chapter 12 has 340 pages and 27 plates", "", ""),
    ("on 2024-03-18 at 14:30 we met", "", ""),
    ("a price of 1,299.00 or 15% less", "", ""),
    ("order 8841290375520016 was shipped", "", ""),
    ("number 6720015583349902 in the list", "", ""),
    ("the sum was 4400123498765511 in all", "", ""),
    ("between 1914 and 1918 there were 3 of 5", "", ""),
    ("build 10.4.2 of the tool fixes 17 faults", "", ""),
    ("rows 100-200 and 300-450 are empty", "", ""),
    ("room 555-7713 is on floor 5", "", ""),
    ("a ratio of 16:9 or 4:3 and 60 frames", "", ""),
    ("meet @ 5 or @ 7 near the gate", "", ""),
    ("follow @nightly for the news", "", ""),
    ("in the 19th and 20th centuries", "", ""),
    ("x2 + y2 = z2 for some numbers", "", ""),
]
