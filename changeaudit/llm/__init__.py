"""Operators for preparing text corpora: duplicates, tokens, languages, leaks, chats, secrets, licences."""
