"""Status messages included in the service's responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Verbatim service messages for an authenticated list request, a publisher's single-article
# request, and all other successful reads.
LIST_MESSAGE = "get ok"
PUBLISHER_DETAIL_MESSAGE = "Get ok !"
READ_MESSAGE = "GET OK"

# Verbatim login endpoint messages, keyed by HTTP status.
LOGIN_MESSAGES = {
    200: "connexion établie",
    400: "username ou mot de passe invalide",
    501: "requete http reçue non traitée par le serveur",
}

# Verbatim service messages (French and English), keyed by a SQL predicate on the request and its
# outcome. The first matching predicate applies.
_MESSAGES_BY_CONDITION = {
    "reason = 'anonymous'": "Unauthorized : insufficient permissions",
    "reason = 'invalid_token'": "Unauthorized : expired or invalid token",
    "status = 501": "Not Implemented : Méthode non supportée",
    "status = 404 AND method = 'DELETE' AND role = 'publisher'": (
        "Not found or insufficient permissions"
    ),
    "status = 404": "Not found",
    "method = 'GET' AND auth = 'none'": READ_MESSAGE,
    "method = 'GET' AND id_article IS NULL": LIST_MESSAGE,
    "method = 'GET' AND role = 'moderator'": READ_MESSAGE,
    "method = 'GET' AND role = 'publisher'": PUBLISHER_DETAIL_MESSAGE,
    "method = 'POST' AND status = 201": "article ajouté avec succès",
    "method = 'PUT' AND status = 200": "update success",
    "method = 'PUT' AND status = 400": "Bad request : contenu null",
    "method = 'PUT' AND status = 401": (
        "Unauthorized : seul un utilisateur publisher peut modifier son article"
    ),
    "method = 'PATCH' AND status = 200": "Ok",
    "method = 'PATCH' AND status = 400": "Bad request",
    "method = 'PATCH' AND status = 401": "Unauthorized: Only a publisher can like a content",
    "method = 'DELETE' AND status = 200": "OK : suppression effectuée avec succès",
    "method = 'DELETE' AND status = 400": "Bad request : Saisir l'identifiant",
}


def status_message() -> Column:
    """Return the message for a request's ``reason`` and ``status``; null if it has no response."""
    message = F.when(F.isnull("status"), None)
    for condition, text in _MESSAGES_BY_CONDITION.items():
        message = message.when(F.expr(condition), text)
    return message
