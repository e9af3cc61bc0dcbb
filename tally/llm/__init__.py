"""Operators for preparing language-model training data from tables of documents, pages, chats and vectors."""
