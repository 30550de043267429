"""Key and cipher expressions for column-level encryption (AES-256-GCM).

Ciphertext is Spark's GCM layout: a random 12-byte nonce, the encrypted UTF-8 text and a
16-byte tag, so its length is the plaintext's UTF-8 length plus 28.  The nonce is drawn
per row, so equal plaintexts give different ciphertexts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
MODE = "GCM"
PADDING = "DEFAULT"


def key_id(key_value: Column, loaded_at: Column) -> Column:
    """Key id of an entity in one load: its key value's text followed by the load stamp.

    The stamp has fixed width, so two (value, stamp) pairs never give the same id.
    NULL key value gives NULL.
    """
    return F.concat(key_value.cast("string"), F.date_format(loaded_at, KEY_STAMP_FORMAT))


def stamp_text(loaded_at) -> str:
    """Python form of the key stamp for a load time."""
    return loaded_at.strftime("%Y-%m-%d %H:%M:%S.%f")


def random_keyset() -> Column:
    """A fresh 32-byte key per row from Java's SecureRandom.

    Three random UUIDs (122 random bits each, drawn from SecureRandom) are hashed with
    SHA-256.  The expression is non-deterministic and re-drawn on every evaluation, so keys
    must be written once and read back before use.
    """
    uuid = "reflect('java.util.UUID', 'randomUUID')"
    return F.unhex(F.sha2(F.expr(f"concat({uuid}, {uuid}, {uuid})"), 256))


def encrypt(value: Column, keyset: Column, aad: Column) -> Column:
    """AES-256-GCM ciphertext of the value's text, bound to the associated data's text."""
    return F.aes_encrypt(value.cast("string"), keyset, F.lit(MODE), F.lit(PADDING), aad=aad.cast("string"))


def decrypt(ciphertext: Column, keyset: Column, aad: Column, strict: bool = False, former: Column | None = None) -> Column:
    """Plaintext text of a ciphertext.

    Strict decryption raises on a wrong key or changed associated data; lenient decryption
    gives NULL instead.  NULL ciphertext, key or associated data gives NULL in both modes.
    While a key takes over from a ``former`` one, a text may still be encrypted under that.
    """
    fn = F.aes_decrypt if strict else F.try_aes_decrypt
    plain = fn(ciphertext, keyset, F.lit(MODE), F.lit(PADDING), aad.cast("string"))
    if former is not None:
        plain = F.coalesce(F.try_aes_decrypt(ciphertext, former, F.lit(MODE), F.lit(PADDING), aad.cast("string")), plain)
    guarded = F.when(keyset.isNotNull() & aad.isNotNull(), plain)
    return guarded.cast("string")


# ---------------------------------------------------------------------------------------
# The warehouse's AEAD format (Tink, AES-GCM): a serialized protobuf keyset and ciphertext
# that starts with an output prefix (0x01 and the 4-byte big-endian key id) followed by the
# same nonce || ciphertext || tag layout Spark produces.

# Type URL of an AES-GCM key in a Tink keyset.
WAREHOUSE_KEY_TYPE_URL = "type.googleapis.com/google.crypto.tink.AesGcmKey"
# Output prefix marker of a Tink-prefixed ciphertext.
WAREHOUSE_PREFIX = "01"


def warehouse_key_id(keyset: Column) -> Column:
    """A stable 32-bit key id per key, with the top nibble set so its varint has five bytes."""
    raw = F.conv(F.substring(F.sha2(keyset, 256), 1, 8), 16, 10).cast("bigint")
    return raw.bitwiseOR(F.lit(1 << 28))


def _varint5_hex(value: Column) -> Column:
    parts = []
    for shift in range(0, 35, 7):
        byte = F.shiftright(value, shift).bitwiseAND(F.lit(0x7F))
        if shift < 28:
            byte = byte.bitwiseOR(F.lit(0x80))
        parts.append(F.lpad(F.hex(byte), 2, "0"))
    return F.concat(*parts)


def _field(tag: int, payload_hex_len: int) -> str:
    return f"{tag:02X}{payload_hex_len:02X}"


def warehouse_keyset(keyset: Column) -> Column:
    """The 32-byte key as a serialized one-key Tink keyset (AES-GCM, enabled, Tink prefix)."""
    url = WAREHOUSE_KEY_TYPE_URL.encode().hex().upper()
    aes_key = _field(0x1A, 32)  # AesGcmKey.key_value, 32 bytes follow
    key_data_len = 2 + len(WAREHOUSE_KEY_TYPE_URL) + 2 + 34 + 2
    key_len = 2 + key_data_len + 2 + 6 + 2
    kid = _varint5_hex(warehouse_key_id(keyset))
    hex_text = F.concat(
        F.lit("08"), kid,                                  # Keyset.primary_key_id
        F.lit(_field(0x12, key_len)),                      # Keyset.key
        F.lit(_field(0x0A, key_data_len)),                 # Key.key_data
        F.lit(_field(0x0A, len(WAREHOUSE_KEY_TYPE_URL)) + url),  # KeyData.type_url
        F.lit(_field(0x12, 34) + aes_key), F.hex(keyset),  # KeyData.value = AesGcmKey
        F.lit("1801"),                                     # KeyData.key_material_type SYMMETRIC
        F.lit("1001"),                                     # Key.status ENABLED
        F.lit("18"), kid,                                  # Key.key_id
        F.lit("2001"),                                     # Key.output_prefix_type TINK
    )
    return F.when(keyset.isNotNull(), F.unhex(hex_text))


def warehouse_ciphertext(ciphertext: Column, keyset: Column) -> Column:
    """Spark GCM ciphertext with the warehouse's output prefix for the key it was made with."""
    prefix = F.concat(F.lit(WAREHOUSE_PREFIX), F.lpad(F.hex(warehouse_key_id(keyset)), 8, "0"))
    return F.when(ciphertext.isNotNull() & keyset.isNotNull(), F.concat(F.unhex(prefix), ciphertext))
