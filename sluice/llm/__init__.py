"""Operators that prepare documents, pages, embeddings and chats for language-model training."""
