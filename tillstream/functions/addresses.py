"""SQL expressions for parsing IPv4 addresses into integers."""

MAX_IPV4_ADDRESS = 2**32 - 1


def parse_dotted_address(text: str) -> str:
    """Parse an a.b.c.d address into an integer, or null if invalid. Zero-padded octets are decimal."""
    octets = [
        rf"try_cast(get(split({text}, r'\.'), {index}) AS int)" for index in range(4)
    ]
    address = " + ".join(
        f"{octet} * {256 ** (3 - index)}L" for index, octet in enumerate(octets)
    )
    is_dotted = (
        rf"{text} RLIKE r'^[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}\z'"
    )
    return f"if(greatest({', '.join(octets)}) <= 255 AND {is_dotted}, {address}, NULL)"


def parse_address_number(text: str) -> str:
    """Parse one to ten digits as an integer IPv4 address, or null if invalid or out of range."""
    address = f"try_cast({text} AS bigint)"
    return rf"if({text} RLIKE r'^[0-9]{{1,10}}\z' AND {address} <= {MAX_IPV4_ADDRESS}, {address}, NULL)"
